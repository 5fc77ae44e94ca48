-- shared_audience_channels: reference statement over views named after the tables.
WITH m AS (
  SELECT DISTINCT c.author_name, v.channel_id
  FROM comments c JOIN videos v ON v.video_id = c.video_id
  WHERE c.author_name IS NOT NULL AND v.channel_id IS NOT NULL
), sizes AS (SELECT channel_id, count(*) AS n FROM m GROUP BY channel_id),
pairs AS (
  SELECT a.channel_id AS channel_a, b.channel_id AS channel_b, count(*) AS shared
  FROM m a JOIN m b ON a.author_name = b.author_name AND encode(a.channel_id) < encode(b.channel_id)
  GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT p.channel_a, p.channel_b, p.shared::BIGINT AS shared_authors, p.shared::DOUBLE / (sa.n + sb.n - p.shared) AS jaccard
FROM pairs p JOIN sizes sa ON sa.channel_id = p.channel_a JOIN sizes sb ON sb.channel_id = p.channel_b
