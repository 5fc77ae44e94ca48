-- read_comment_items: reference statement over views named after the tables.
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
)
SELECT run_id, request_id AS video_id, page_no, pos::INT AS position,
       items[pos + 1].snippet.topLevelComment.id AS comment_id,
       items[pos + 1].snippet.topLevelComment.snippet.authorDisplayName AS author_name,
       items[pos + 1].snippet.topLevelComment.snippet.textDisplay AS comment_text,
       coalesce(items[pos + 1].snippet.topLevelComment.snippet.likeCount, 0)::BIGINT AS like_count,
       try_cast(items[pos + 1].snippet.topLevelComment.snippet.publishedAt AS TIMESTAMPTZ) AS published_at,
       fetched_at
FROM (SELECT *, unnest(generate_series(0, n_items - 1)) AS pos FROM ch WHERE n_items > 0)
