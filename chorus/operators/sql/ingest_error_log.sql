-- ingest_error_log: reference statement over views named after the tables.
WITH r AS (
WITH p AS (SELECT request_id, run_id, trim(channel_input, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS s FROM channel_requests),
r AS (
  SELECT request_id, run_id, s,
         s LIKE 'UC%' AND length(s) >= 10 AS is_id,
         contains(s, 'youtube.com') AND regexp_extract(s, '/channel/([^/?]+)', 1) <> '' AS by_path,
         contains(s, 'youtube.com') AS on_site
  FROM p
), parsed AS (
  SELECT request_id, run_id,
         CASE WHEN is_id THEN s WHEN by_path THEN regexp_extract(s, '/channel/([^/?]+)', 1) END AS channel_id,
         CASE WHEN s IS NULL OR is_id OR by_path THEN NULL
              WHEN on_site AND contains(s, '/@') THEN string_split(s, '/@')[-1]
              WHEN on_site THEN string_split(s, '/')[-1]
              WHEN s LIKE '@%' THEN substr(s, 2)
              ELSE s END AS handle FROM r),
sp AS (SELECT DISTINCT * FROM search_pages),
outcome AS (
  SELECT run_id, request_id AS handle,
         bool_or(error IS NULL) AS any_ok,
         bool_or(error IS NULL AND len(from_json(body, '{"items":[{"snippet":{"channelId":"VARCHAR"}}]}').items) > 0) AS any_hit,
         arg_max(from_json(body, '{"items":[{"snippet":{"channelId":"VARCHAR"}}]}').items[1].snippet.channelId, fetched_at)
           FILTER (WHERE error IS NULL AND len(from_json(body, '{"items":[{"snippet":{"channelId":"VARCHAR"}}]}').items) > 0) AS top
  FROM sp GROUP BY ALL
)
SELECT p.request_id, p.run_id, p.handle,
       CASE WHEN p.channel_id IS NOT NULL THEN p.channel_id WHEN coalesce(o.any_hit, false) THEN o.top END AS channel_id,
       CASE WHEN p.channel_id IS NOT NULL THEN 'direct' WHEN coalesce(o.any_hit, false) THEN 'searched'
            WHEN coalesce(o.any_ok, false) THEN 'not_found' ELSE 'failed' END AS status
FROM parsed p LEFT JOIN outcome o ON o.run_id = p.run_id AND o.handle = p.handle
), chp AS (SELECT DISTINCT * FROM channel_pages),
chi AS (
  SELECT run_id, request_id AS channel_id, page_no, error, fetched_at,
         CASE WHEN error IS NULL THEN from_json(body, '{"items":[{"id":"VARCHAR","snippet":{"title":"VARCHAR"},"contentDetails":{"relatedPlaylists":{"uploads":"VARCHAR"}}}]}').items[1] END AS first
  FROM chp
), cp AS (
  SELECT DISTINCT * FROM comment_pages WHERE error IS NULL
), cj AS (
  SELECT request_id, page_no, page_token, error, run_id, fetched_at,
         CASE WHEN error IS NULL THEN from_json(body, '{"nextPageToken":"VARCHAR","items":[{"snippet":{"topLevelComment":{"id":"VARCHAR","snippet":{"authorDisplayName":"VARCHAR","textDisplay":"VARCHAR","likeCount":"BIGINT","publishedAt":"VARCHAR"}}}}]}').items END AS items
  FROM cp
), ch AS (
  SELECT *, coalesce(len(items), 0) AS n_items,
         coalesce(list_bool_or(list_transform(items, lambda x: x.snippet.topLevelComment.id IS NULL)), false) AS missing_id
  FROM cj
)
SELECT r.run_id, 'resolve' AS stage, q.channel_input AS subject, r.status AS reason, NULL::INT AS page_no
FROM r JOIN channel_requests q USING (request_id) WHERE r.status IN ('not_found', 'failed')
UNION ALL
  SELECT run_id, 'search' AS stage, request_id AS subject, error AS reason, page_no FROM (SELECT DISTINCT * FROM search_pages) WHERE error IS NOT NULL
  UNION ALL
  SELECT run_id, 'channel' AS stage, request_id AS subject, error AS reason, page_no FROM (SELECT DISTINCT * FROM channel_pages) WHERE error IS NOT NULL
  UNION ALL
  SELECT run_id, 'playlist' AS stage, request_id AS subject, error AS reason, page_no FROM (SELECT DISTINCT * FROM playlist_pages) WHERE error IS NOT NULL
  UNION ALL
  SELECT run_id, 'comment' AS stage, request_id AS subject, error AS reason, page_no FROM (SELECT DISTINCT * FROM comment_pages) WHERE error IS NOT NULL
UNION ALL
SELECT run_id, 'channel', channel_id, 'not_found', page_no FROM chi WHERE error IS NULL AND first IS NULL
UNION ALL
SELECT run_id, 'comment', request_id, 'missing comment id', page_no
FROM (SELECT *, unnest(items) AS it FROM ch WHERE n_items > 0) WHERE it.snippet.topLevelComment.id IS NULL
