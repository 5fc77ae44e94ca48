-- handle_resolution_conflicts: reference statement over views named after the tables.
WITH sp AS (SELECT DISTINCT * FROM search_pages WHERE error IS NULL AND body IS NOT NULL),
top AS (
  SELECT request_id AS handle, run_id, fetched_at, from_json(body, '{"items":[{"snippet":{"channelId":"VARCHAR"}}]}').items[1].snippet.channelId AS channel_id
  FROM sp WHERE len(from_json(body, '{"items":[{"snippet":{"channelId":"VARCHAR"}}]}').items) > 0
)
SELECT handle, count(DISTINCT channel_id)::BIGINT AS channels, count(DISTINCT run_id)::BIGINT AS runs,
       arg_max(channel_id, (fetched_at, run_id)) AS latest_channel_id
FROM top GROUP BY handle HAVING count(DISTINCT channel_id) >= 2
