-- fetch_error_summary: reference statement over views named after the tables.
WITH p AS (
SELECT DISTINCT *, 'search' AS source FROM search_pages
UNION ALL
SELECT DISTINCT *, 'channel' AS source FROM channel_pages
UNION ALL
SELECT DISTINCT *, 'playlist' AS source FROM playlist_pages
UNION ALL
SELECT DISTINCT *, 'comment' AS source FROM comment_pages
)
SELECT source, error, count(*)::BIGINT AS failed_pages, count(DISTINCT request_id)::BIGINT AS requests,
       count(DISTINCT run_id)::BIGINT AS runs
FROM p WHERE error IS NOT NULL GROUP BY source, error
