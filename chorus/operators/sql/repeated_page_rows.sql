-- repeated_page_rows: reference statement over views named after the tables.
SELECT 'search' AS source, (SELECT count(*) FROM search_pages)::BIGINT AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM search_pages))::BIGINT AS distinct_rows,
       ((SELECT count(*) FROM search_pages) - (SELECT count(*) FROM (SELECT DISTINCT * FROM search_pages)))::BIGINT AS repeated,
       (SELECT count(*) FROM (SELECT run_id, request_id, page_no FROM search_pages GROUP BY ALL HAVING count(*) > 1))::BIGINT AS repeated_requests
UNION ALL
SELECT 'channel' AS source, (SELECT count(*) FROM channel_pages)::BIGINT AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM channel_pages))::BIGINT AS distinct_rows,
       ((SELECT count(*) FROM channel_pages) - (SELECT count(*) FROM (SELECT DISTINCT * FROM channel_pages)))::BIGINT AS repeated,
       (SELECT count(*) FROM (SELECT run_id, request_id, page_no FROM channel_pages GROUP BY ALL HAVING count(*) > 1))::BIGINT AS repeated_requests
UNION ALL
SELECT 'playlist' AS source, (SELECT count(*) FROM playlist_pages)::BIGINT AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM playlist_pages))::BIGINT AS distinct_rows,
       ((SELECT count(*) FROM playlist_pages) - (SELECT count(*) FROM (SELECT DISTINCT * FROM playlist_pages)))::BIGINT AS repeated,
       (SELECT count(*) FROM (SELECT run_id, request_id, page_no FROM playlist_pages GROUP BY ALL HAVING count(*) > 1))::BIGINT AS repeated_requests
UNION ALL
SELECT 'comment' AS source, (SELECT count(*) FROM comment_pages)::BIGINT AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM comment_pages))::BIGINT AS distinct_rows,
       ((SELECT count(*) FROM comment_pages) - (SELECT count(*) FROM (SELECT DISTINCT * FROM comment_pages)))::BIGINT AS repeated,
       (SELECT count(*) FROM (SELECT run_id, request_id, page_no FROM comment_pages GROUP BY ALL HAVING count(*) > 1))::BIGINT AS repeated_requests
