-- stream_video_comment_counts: reference statement over views named after the tables.
WITH p AS (SELECT DISTINCT * FROM comment_pages WHERE error IS NULL)
SELECT request_id AS video_id, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS window_start,
       sum(coalesce(len(from_json(body, '{"nextPageToken":"VARCHAR","items":[{"snippet":{"topLevelComment":{"id":"VARCHAR","snippet":{"authorDisplayName":"VARCHAR","textDisplay":"VARCHAR","likeCount":"BIGINT","publishedAt":"VARCHAR"}}}}]}').items), 0))::BIGINT AS items,
       count(DISTINCT (run_id, page_no))::BIGINT AS pages
FROM p GROUP BY 1, 2 HAVING sum(coalesce(len(from_json(body, '{"nextPageToken":"VARCHAR","items":[{"snippet":{"topLevelComment":{"id":"VARCHAR","snippet":{"authorDisplayName":"VARCHAR","textDisplay":"VARCHAR","likeCount":"BIGINT","publishedAt":"VARCHAR"}}}}]}').items), 0)) > 0
