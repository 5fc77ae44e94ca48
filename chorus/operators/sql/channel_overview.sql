-- channel_overview: reference statement over views named after the tables.
WITH pv AS (
  SELECT c.video_id, count(*) AS n,
         count(*) FILTER (WHERE coalesce(c.sentiment_label = 'POSITIVE', false)) AS p,
         count(*) FILTER (WHERE coalesce(c.sentiment_label = 'NEGATIVE', false)) AS q
  FROM comments c WHERE c.is_valid = 1 AND c.video_id IS NOT NULL GROUP BY c.video_id
), ch AS (
  SELECT v.channel_id, count(*) AS videos, coalesce(sum(pv.n), 0) AS valid_comments, sum(pv.p) AS p, sum(pv.q) AS q,
         arg_min(v.video_id, (CASE WHEN pv.n > 0 THEN -pv.n ELSE 1 END, encode(v.video_id))) FILTER (WHERE pv.n > 0) AS top_video_id
  FROM videos v LEFT JOIN pv ON pv.video_id = v.video_id WHERE v.channel_id IS NOT NULL GROUP BY v.channel_id
), au AS (
  SELECT v.channel_id, count(DISTINCT c.author_name) AS authors
  FROM comments c JOIN videos v ON v.video_id = c.video_id
  WHERE c.is_valid = 1 AND c.author_name IS NOT NULL AND v.channel_id IS NOT NULL GROUP BY v.channel_id
)
SELECT c.channel_id, c.channel_title, coalesce(ch.videos, 0)::BIGINT AS videos, coalesce(ch.valid_comments, 0)::BIGINT AS valid_comments,
       CASE WHEN coalesce(ch.valid_comments, 0) = 0 THEN NULL ELSE ch.p::DOUBLE / ch.valid_comments END AS pos_pct,
       CASE WHEN coalesce(ch.valid_comments, 0) = 0 THEN NULL ELSE ch.q::DOUBLE / ch.valid_comments END AS neg_pct,
       coalesce(au.authors, 0)::BIGINT AS authors, ch.top_video_id
FROM channels c LEFT JOIN ch ON ch.channel_id = c.channel_id LEFT JOIN au ON au.channel_id = c.channel_id
