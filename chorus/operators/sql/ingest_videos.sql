-- ingest_videos: reference statement over views named after the tables.
WITH chp AS (SELECT DISTINCT * FROM channel_pages),
chi AS (
  SELECT run_id, request_id AS channel_id, page_no, error, fetched_at,
         CASE WHEN error IS NULL THEN from_json(body, '{"items":[{"id":"VARCHAR","snippet":{"title":"VARCHAR"},"contentDetails":{"relatedPlaylists":{"uploads":"VARCHAR"}}}]}').items[1] END AS first
  FROM chp
), owners AS (
  SELECT run_id, first.contentDetails.relatedPlaylists.uploads AS playlist_id,
         arg_max(channel_id, (fetched_at, channel_id)) AS owner
  FROM chi WHERE first IS NOT NULL AND first.contentDetails.relatedPlaylists.uploads IS NOT NULL GROUP BY ALL
), pp AS (SELECT DISTINCT * FROM playlist_pages),
pj AS (
  SELECT *, coalesce(len(items), 0) AS n_items FROM (
    SELECT request_id, page_no, error, run_id, fetched_at,
           CASE WHEN error IS NULL THEN from_json(body, '{"nextPageToken":"VARCHAR","items":[{"snippet":{"title":"VARCHAR"},"contentDetails":{"videoId":"VARCHAR","videoPublishedAt":"VARCHAR"}}]}').items END AS items FROM pp)
), pw AS (
  SELECT *, bool_or(error IS NOT NULL) OVER (PARTITION BY run_id, request_id) AS failed,
         coalesce(sum(n_items) OVER (PARTITION BY run_id, request_id ORDER BY page_no, fetched_at
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM pj
), kept AS (
  SELECT run_id, request_id AS playlist_id, page_no, pos, fetched_at,
         items[pos + 1].contentDetails.videoId AS video_id, items[pos + 1].snippet.title AS video_title,
         try_cast(items[pos + 1].contentDetails.videoPublishedAt AS TIMESTAMPTZ) AS published_at
  FROM (SELECT *, unnest(generate_series(0, n_items - 1)) AS pos FROM pw WHERE NOT failed AND before < 10 AND n_items > 0)
  WHERE before + pos < 10
), b AS (
  SELECT k.video_id, o.owner AS channel_id, k.video_title, k.published_at, 0::BIGINT AS like_count, 0::BIGINT AS comment_count,
         'https://www.youtube.com/watch?v=' || k.video_id AS video_url,
         row_number() OVER (PARTITION BY k.video_id ORDER BY k.fetched_at DESC, k.run_id DESC, k.page_no DESC, k.pos DESC, k.playlist_id DESC) AS rn
  FROM kept k JOIN owners o ON o.run_id = k.run_id AND o.playlist_id = k.playlist_id
  WHERE k.video_id IS NOT NULL
)
SELECT * FROM videos WHERE video_id NOT IN (SELECT video_id FROM b)
UNION ALL
SELECT video_id, channel_id, video_title, published_at, like_count, comment_count, video_url FROM b WHERE rn = 1
