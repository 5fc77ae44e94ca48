-- new_comments_per_run: reference statement over views named after the tables.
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
), cw AS (
  SELECT *,
         bool_or(error IS NOT NULL OR missing_id) OVER (PARTITION BY run_id, request_id) AS fetch_failed,
         coalesce(sum(n_items) OVER (PARTITION BY run_id, request_id ORDER BY page_no, fetched_at
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS items_before
  FROM ch
), kept AS (
  SELECT run_id, request_id AS video_id, page_no, pos AS position, fetched_at,
         items[pos + 1].snippet.topLevelComment.id AS comment_id,
         items[pos + 1].snippet.topLevelComment.snippet.authorDisplayName AS author_name,
         items[pos + 1].snippet.topLevelComment.snippet.textDisplay AS raw_text,
         coalesce(items[pos + 1].snippet.topLevelComment.snippet.likeCount, 0) AS like_count,
         try_cast(items[pos + 1].snippet.topLevelComment.snippet.publishedAt AS TIMESTAMPTZ) AS published_at
  FROM (SELECT *, unnest(generate_series(0, n_items - 1)) AS pos FROM cw WHERE NOT fetch_failed AND items_before < 500 AND n_items > 0)
  WHERE items_before + pos < 500
), starts AS (
  SELECT run_id, min(fetched_at) AS t FROM cp GROUP BY run_id
), k AS (
  SELECT run_id, comment_id, count(*) AS n FROM kept WHERE comment_id IS NOT NULL GROUP BY ALL
), first_run AS (
  SELECT k.comment_id, arg_min(k.run_id, (s.t, k.run_id)) AS fr FROM k JOIN starts s USING (run_id) GROUP BY k.comment_id
)
SELECT k.run_id, sum(k.n)::BIGINT AS items, count(*)::BIGINT AS comments,
       count(*) FILTER (WHERE f.fr = k.run_id AND k.comment_id NOT IN (SELECT comment_id FROM comments WHERE comment_id IS NOT NULL))::BIGINT AS new_comments,
       (count(*) - count(*) FILTER (WHERE f.fr = k.run_id AND k.comment_id NOT IN (SELECT comment_id FROM comments WHERE comment_id IS NOT NULL)))::BIGINT AS refetched
FROM k JOIN first_run f USING (comment_id)
GROUP BY k.run_id
