-- daily_comment_volume: reference statement over views named after the tables.
WITH d AS (
  SELECT v.channel_id, timezone('UTC', c.published_at)::DATE AS day, count(*) AS comments,
         count(*) FILTER (WHERE coalesce(c.sentiment_label = 'NEGATIVE', false)) AS negative
  FROM comments c JOIN videos v ON v.video_id = c.video_id
WHERE c.is_valid = 1 AND c.published_at IS NOT NULL AND v.channel_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.channel_id, a.day, a.comments::BIGINT AS comments, a.negative::BIGINT AS negative,
       (SELECT sum(b.comments) FROM d b WHERE b.channel_id = a.channel_id AND b.day BETWEEN a.day - 6 AND a.day)::BIGINT AS trailing_7d
FROM d a
