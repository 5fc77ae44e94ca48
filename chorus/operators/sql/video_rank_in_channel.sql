-- video_rank_in_channel: reference statement over views named after the tables.
WITH per_video AS (
  SELECT v.video_id, v.channel_id, coalesce(n.valid_comments, 0) AS valid_comments
  FROM videos v LEFT JOIN (SELECT video_id, count(*) AS valid_comments FROM comments WHERE is_valid = 1 GROUP BY video_id) n
    ON n.video_id = v.video_id
  WHERE v.channel_id IS NOT NULL
)
SELECT video_id, channel_id, valid_comments::BIGINT AS valid_comments,
       CASE WHEN sum(valid_comments) OVER (PARTITION BY channel_id) = 0 THEN NULL
            ELSE valid_comments::DOUBLE / sum(valid_comments) OVER (PARTITION BY channel_id) END AS share,
       rank() OVER (PARTITION BY channel_id ORDER BY valid_comments DESC)::INT AS rank
FROM per_video
