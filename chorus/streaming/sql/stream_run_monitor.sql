-- stream_run_monitor: reference statement over views named after the tables.
WITH l AS (
  SELECT run_id, lower(trim(stage, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS s, ok, logged_at FROM (SELECT DISTINCT * FROM run_stages)
), f AS (
  SELECT run_id, max(logged_at) AS last_logged_at,
       bool_or(s = 'resolve_input' AND coalesce(ok, false)) AS d_resolve_input,
       bool_or(s = 'fetch_videos' AND coalesce(ok, false)) AS d_fetch_videos,
       bool_or(s = 'fetch_comments' AND coalesce(ok, false)) AS d_fetch_comments,
       bool_or(s = 'store' AND coalesce(ok, false)) AS d_store,
       bool_or(s = 'score' AND coalesce(ok, false)) AS d_score,
       bool_or(s = 'report' AND coalesce(ok, false)) AS d_report,
       count(*) FILTER (WHERE s = 'resolve_input' AND NOT ok) AS n_resolve_input,
       count(*) FILTER (WHERE s = 'fetch_videos' AND NOT ok) AS n_fetch_videos,
       count(*) FILTER (WHERE s = 'fetch_comments' AND NOT ok) AS n_fetch_comments,
       count(*) FILTER (WHERE s = 'store' AND NOT ok) AS n_store,
       count(*) FILTER (WHERE s = 'score' AND NOT ok) AS n_score,
       count(*) FILTER (WHERE s = 'report' AND NOT ok) AS n_report
  FROM l GROUP BY run_id
)
SELECT run_id, (d_resolve_input::INT + d_fetch_videos::INT + d_fetch_comments::INT + d_store::INT + d_score::INT + d_report::INT)::INT AS stages_done,
       CASE WHEN (d_resolve_input::INT + d_fetch_videos::INT + d_fetch_comments::INT + d_store::INT + d_score::INT + d_report::INT) = 6 THEN 'complete' WHEN CASE WHEN NOT d_resolve_input THEN n_resolve_input > 0 WHEN NOT d_fetch_videos THEN n_fetch_videos > 0 WHEN NOT d_fetch_comments THEN n_fetch_comments > 0 WHEN NOT d_store THEN n_store > 0 WHEN NOT d_score THEN n_score > 0 WHEN NOT d_report THEN n_report > 0 ELSE false END THEN 'failed' ELSE 'stopped' END AS status,
       (CASE WHEN d_resolve_input THEN n_resolve_input ELSE 0 END + CASE WHEN d_fetch_videos THEN n_fetch_videos ELSE 0 END + CASE WHEN d_fetch_comments THEN n_fetch_comments ELSE 0 END + CASE WHEN d_store THEN n_store ELSE 0 END + CASE WHEN d_score THEN n_score ELSE 0 END + CASE WHEN d_report THEN n_report ELSE 0 END)::BIGINT AS restarts, last_logged_at
FROM f
