-- completion_rate: reference statement over views named after the tables.
WITH flags AS (
SELECT run_id, max(logged_at) AS last_logged_at,
       bool_or(s = 'resolve_input' AND coalesce(ok, false)) AS d_resolve_input,
       bool_or(s = 'fetch_videos' AND coalesce(ok, false)) AS d_fetch_videos,
       bool_or(s = 'fetch_comments' AND coalesce(ok, false)) AS d_fetch_comments,
       bool_or(s = 'store' AND coalesce(ok, false)) AS d_store,
       bool_or(s = 'score' AND coalesce(ok, false)) AS d_score,
       bool_or(s = 'report' AND coalesce(ok, false)) AS d_report,
       bool_or(s = 'resolve_input' AND coalesce(NOT ok, false)) AS f_resolve_input,
       bool_or(s = 'fetch_videos' AND coalesce(NOT ok, false)) AS f_fetch_videos,
       bool_or(s = 'fetch_comments' AND coalesce(NOT ok, false)) AS f_fetch_comments,
       bool_or(s = 'store' AND coalesce(NOT ok, false)) AS f_store,
       bool_or(s = 'score' AND coalesce(NOT ok, false)) AS f_score,
       bool_or(s = 'report' AND coalesce(NOT ok, false)) AS f_report
FROM (SELECT run_id, lower(trim(stage, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS s, ok, logged_at FROM run_stages) l
GROUP BY run_id
)
SELECT count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE d_resolve_input::INT + d_fetch_videos::INT + d_fetch_comments::INT + d_store::INT + d_score::INT + d_report::INT = 6)::BIGINT AS completed,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE d_resolve_input::INT + d_fetch_videos::INT + d_fetch_comments::INT + d_store::INT + d_score::INT + d_report::INT = 6))::DOUBLE / count(*) END AS completion_rate
FROM flags
