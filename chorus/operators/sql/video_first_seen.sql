-- video_first_seen: reference statement over views named after the tables.
WITH pp AS (SELECT DISTINCT * FROM playlist_pages WHERE error IS NULL AND body IS NOT NULL),
it AS (
  SELECT run_id, request_id, fetched_at, unnest(from_json(body, '{"nextPageToken":"VARCHAR","items":[{"snippet":{"title":"VARCHAR"},"contentDetails":{"videoId":"VARCHAR","videoPublishedAt":"VARCHAR"}}]}').items).contentDetails.videoId AS video_id FROM pp
)
SELECT video_id, min(fetched_at) AS first_seen_at, arg_min(run_id, (fetched_at, run_id)) AS first_run,
       count(DISTINCT run_id)::BIGINT AS runs, arg_min(request_id, (fetched_at, run_id)) AS playlist_id,
       video_id IN (SELECT video_id FROM videos WHERE video_id IS NOT NULL) AS in_store
FROM it WHERE video_id IS NOT NULL GROUP BY video_id
