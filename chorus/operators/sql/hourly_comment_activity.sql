-- hourly_comment_activity: reference statement over views named after the tables.
WITH h AS (
  SELECT v.channel_id, hour(timezone('UTC', c.published_at))::INT AS hour, count(*) AS comments,
         count(*) FILTER (WHERE coalesce(c.sentiment_label = 'NEGATIVE', false)) AS neg
  FROM comments c JOIN videos v ON v.video_id = c.video_id
WHERE c.is_valid = 1 AND c.published_at IS NOT NULL
  GROUP BY 1, 2
)
SELECT channel_id, hour, comments::BIGINT AS comments,
       comments::DOUBLE / sum(comments) OVER (PARTITION BY channel_id) AS share,
       neg::DOUBLE / comments AS neg_share
FROM h
