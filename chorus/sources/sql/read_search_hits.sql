-- read_search_hits: reference statement over views named after the tables.
WITH p AS (SELECT DISTINCT * FROM search_pages WHERE error IS NULL AND body IS NOT NULL),
j AS (SELECT request_id, run_id, json_extract(body, '$.items')::JSON[] AS items FROM p)
SELECT request_id AS handle, run_id, (i - 1)::INT AS rank, json_extract_string(items[i], '$.snippet.channelId') AS channel_id
FROM j, range(1, len(items) + 1) t(i)
