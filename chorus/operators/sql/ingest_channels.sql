-- ingest_channels: reference statement over views named after the tables.
WITH chp AS (SELECT DISTINCT * FROM channel_pages),
chi AS (
  SELECT run_id, request_id AS channel_id, page_no, error, fetched_at,
         CASE WHEN error IS NULL THEN from_json(body, '{"items":[{"id":"VARCHAR","snippet":{"title":"VARCHAR"},"contentDetails":{"relatedPlaylists":{"uploads":"VARCHAR"}}}]}').items[1] END AS first
  FROM chp
), b AS (
  SELECT channel_id, first.snippet.title AS channel_title, 'https://www.youtube.com/channel/' || channel_id AS channel_url,
         fetched_at AS retrieved_at,
         row_number() OVER (PARTITION BY channel_id ORDER BY fetched_at DESC, run_id DESC) AS rn
  FROM chi WHERE first IS NOT NULL
)
SELECT * FROM channels WHERE channel_id NOT IN (SELECT channel_id FROM b)
UNION ALL
SELECT channel_id, channel_title, channel_url, retrieved_at FROM b WHERE rn = 1
