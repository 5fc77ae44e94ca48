-- stream_fetch_errors: reference statement over views named after the tables.
WITH p AS (
  SELECT DISTINCT *, 'search' AS source FROM search_pages
  UNION ALL
  SELECT DISTINCT *, 'channel' AS source FROM channel_pages
  UNION ALL
  SELECT DISTINCT *, 'playlist' AS source FROM playlist_pages
  UNION ALL
  SELECT DISTINCT *, 'comment' AS source FROM comment_pages
), w AS (SELECT source, error, to_timestamp(floor(epoch(fetched_at) / 600) * 600) AS window_start FROM p)
SELECT source, window_start, count(*)::BIGINT AS pages, count(*) FILTER (WHERE error IS NOT NULL)::BIGINT AS failed,
       (count(*) FILTER (WHERE error IS NOT NULL))::DOUBLE / count(*) AS error_rate
FROM w GROUP BY source, window_start
