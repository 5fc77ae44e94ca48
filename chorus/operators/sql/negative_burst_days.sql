-- negative_burst_days: reference statement over views named after the tables.
WITH d AS (
  SELECT video_id, timezone('UTC', published_at)::DATE AS day, count(*) AS neg
  FROM comments
  WHERE is_valid = 1 AND video_id IS NOT NULL AND published_at IS NOT NULL AND coalesce(sentiment_label = 'NEGATIVE', false)
  GROUP BY 1, 2
), b AS (
  SELECT a.video_id, a.day, a.neg,
         coalesce((SELECT sum(x.neg) FROM d x WHERE x.video_id = a.video_id AND x.day BETWEEN a.day - 7 AND a.day - 1), 0) / 7.0 AS baseline
  FROM d a
)
SELECT video_id, day, neg::BIGINT AS neg, baseline::DOUBLE AS baseline FROM b WHERE neg >= 10 AND neg >= 3 * baseline
