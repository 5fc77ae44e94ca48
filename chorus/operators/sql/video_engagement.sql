-- video_engagement: reference statement over views named after the tables.
WITH pv AS (
  SELECT video_id, count(*) AS comments,
         count(*) FILTER (WHERE is_valid = 1) AS valid_comments,
         count(DISTINCT author_name) FILTER (WHERE is_valid = 1) AS authors,
         sum(coalesce(like_count, 0)) FILTER (WHERE is_valid = 1) AS total_likes,
         avg(like_count) FILTER (WHERE is_valid = 1) AS avg_likes,
         count(*) FILTER (WHERE is_valid = 1 AND like_count > 0) AS liked
  FROM comments WHERE video_id IS NOT NULL GROUP BY video_id
)
SELECT v.video_id, v.channel_id, coalesce(pv.comments, 0)::BIGINT AS comments,
       coalesce(pv.valid_comments, 0)::BIGINT AS valid_comments, coalesce(pv.authors, 0)::BIGINT AS authors,
       coalesce(pv.total_likes, 0)::BIGINT AS total_likes, pv.avg_likes,
       CASE WHEN coalesce(pv.valid_comments, 0) = 0 THEN NULL ELSE pv.liked::DOUBLE / pv.valid_comments END AS liked_share
FROM videos v LEFT JOIN pv ON pv.video_id = v.video_id
