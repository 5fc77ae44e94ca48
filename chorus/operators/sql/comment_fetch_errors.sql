-- comment_fetch_errors: reference statement over views named after the tables.
WITH cp AS (
  SELECT DISTINCT * FROM comment_pages 
), cj AS (
  SELECT request_id, page_no, page_token, error, run_id, fetched_at,
         CASE WHEN error IS NULL THEN from_json(body, '{"nextPageToken":"VARCHAR","items":[{"snippet":{"topLevelComment":{"id":"VARCHAR","snippet":{"authorDisplayName":"VARCHAR","textDisplay":"VARCHAR","likeCount":"BIGINT","publishedAt":"VARCHAR"}}}}]}').items END AS items
  FROM cp
), ch AS (
  SELECT *, coalesce(len(items), 0) AS n_items,
         coalesce(list_bool_or(list_transform(items, lambda x: x.snippet.topLevelComment.id IS NULL)), false) AS missing_id
  FROM cj
)
SELECT run_id, request_id AS video_id,
       coalesce(arg_min(error, page_no) FILTER (WHERE error IS NOT NULL), 'missing comment id') AS reason,
       coalesce(min(page_no) FILTER (WHERE error IS NOT NULL), min(page_no) FILTER (WHERE error IS NULL AND missing_id))::INT AS failed_page,
       coalesce(sum(n_items) FILTER (WHERE error IS NULL), 0)::BIGINT AS items_discarded
FROM ch GROUP BY run_id, request_id
HAVING bool_or(error IS NOT NULL) OR bool_or(error IS NULL AND missing_id)
