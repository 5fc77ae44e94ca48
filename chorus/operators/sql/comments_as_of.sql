-- comments_as_of: reference statement over views named after the tables.
WITH cp AS (
  SELECT DISTINCT * FROM comment_pages WHERE fetched_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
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
), batch AS (
  SELECT comment_id, video_id, author_name, trim(replace(coalesce(raw_text, ''), chr(10), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS comment_text, like_count::BIGINT AS like_count,
         published_at, NULL::VARCHAR AS raw_language, (trim(replace(coalesce(raw_text, ''), chr(10), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> '')::INT AS is_valid
  FROM (SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC, run_id DESC, page_no DESC, position DESC, video_id DESC) AS rn FROM kept)
  WHERE rn = 1
)
SELECT comment_id, video_id, author_name, comment_text, like_count, published_at, raw_language, is_valid
FROM comments WHERE comment_id NOT IN (SELECT comment_id FROM batch WHERE comment_id IS NOT NULL)
UNION ALL
SELECT * FROM batch
