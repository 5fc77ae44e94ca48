-- run_ingest_stats: reference statement over views named after the tables.
WITH p AS (
  SELECT DISTINCT *, 'search' AS source FROM search_pages
  UNION ALL
  SELECT DISTINCT *, 'channel' AS source FROM channel_pages
  UNION ALL
  SELECT DISTINCT *, 'playlist' AS source FROM playlist_pages
  UNION ALL
  SELECT DISTINCT *, 'comment' AS source FROM comment_pages
), per_run AS (
  SELECT run_id,
         count(*) FILTER (WHERE source = 'search') AS search_pages,
         count(*) FILTER (WHERE source = 'channel') AS channel_pages,
         count(*) FILTER (WHERE source = 'playlist') AS playlist_pages,
         count(*) FILTER (WHERE source = 'comment') AS comment_pages,
         count(*) FILTER (WHERE error IS NOT NULL) AS failed_pages,
         coalesce(sum(coalesce(len(from_json(body, '{"nextPageToken":"VARCHAR","items":[{"snippet":{"topLevelComment":{"id":"VARCHAR","snippet":{"authorDisplayName":"VARCHAR","textDisplay":"VARCHAR","likeCount":"BIGINT","publishedAt":"VARCHAR"}}}}]}').items), 0)) FILTER (WHERE source = 'comment' AND error IS NULL), 0) AS comment_items,
         count(DISTINCT request_id) FILTER (WHERE source = 'comment') AS videos_requested
  FROM p GROUP BY run_id
), inputs AS (SELECT run_id, count(*) AS inputs FROM channel_requests GROUP BY run_id)
SELECT coalesce(i.run_id, r.run_id) AS run_id, coalesce(i.inputs, 0)::BIGINT AS inputs,
       coalesce(r.search_pages, 0)::BIGINT AS search_pages, coalesce(r.channel_pages, 0)::BIGINT AS channel_pages,
       coalesce(r.playlist_pages, 0)::BIGINT AS playlist_pages, coalesce(r.comment_pages, 0)::BIGINT AS comment_pages,
       coalesce(r.failed_pages, 0)::BIGINT AS failed_pages, coalesce(r.comment_items, 0)::BIGINT AS comment_items,
       coalesce(r.videos_requested, 0)::BIGINT AS videos_requested
FROM inputs i FULL OUTER JOIN per_run r ON r.run_id = i.run_id
