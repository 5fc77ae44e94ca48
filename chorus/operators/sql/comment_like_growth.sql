-- comment_like_growth: reference statement over views named after the tables.
WITH cp AS (
  SELECT DISTINCT * FROM comment_pages WHERE error IS NULL AND body IS NOT NULL
), cj AS (
  SELECT request_id, page_no, page_token, error, run_id, fetched_at,
         CASE WHEN error IS NULL THEN from_json(body, '{"nextPageToken":"VARCHAR","items":[{"snippet":{"topLevelComment":{"id":"VARCHAR","snippet":{"authorDisplayName":"VARCHAR","textDisplay":"VARCHAR","likeCount":"BIGINT","publishedAt":"VARCHAR"}}}}]}').items END AS items
  FROM cp
), ch AS (
  SELECT *, coalesce(len(items), 0) AS n_items,
         coalesce(list_bool_or(list_transform(items, lambda x: x.snippet.topLevelComment.id IS NULL)), false) AS missing_id
  FROM cj
), it AS (
  SELECT run_id, request_id AS video_id, page_no, pos, fetched_at,
         items[pos + 1].snippet.topLevelComment.id AS comment_id,
         coalesce(items[pos + 1].snippet.topLevelComment.snippet.likeCount, 0) AS likes
  FROM (SELECT *, unnest(generate_series(0, n_items - 1)) AS pos FROM ch WHERE n_items > 0)
)
SELECT comment_id, arg_max(video_id, (fetched_at, run_id, page_no, pos)) AS video_id, count(DISTINCT run_id)::BIGINT AS fetches,
       arg_min(likes, (fetched_at, run_id, page_no, pos))::BIGINT AS first_likes,
       arg_max(likes, (fetched_at, run_id, page_no, pos))::BIGINT AS last_likes,
       (arg_max(likes, (fetched_at, run_id, page_no, pos)) - arg_min(likes, (fetched_at, run_id, page_no, pos)))::BIGINT AS growth
FROM it WHERE comment_id IS NOT NULL
GROUP BY comment_id HAVING count(DISTINCT run_id) >= 2
