-- video_comment_velocity: reference statement over views named after the tables.
SELECT v.video_id,
       count(c.comment_id)::BIGINT AS valid_comments,
       count(c.comment_id) FILTER (WHERE c.published_at >= v.published_at AND c.published_at < v.published_at + INTERVAL 1 DAY)::BIGINT AS first_day,
       count(c.comment_id) FILTER (WHERE c.published_at >= v.published_at AND c.published_at < v.published_at + INTERVAL 7 DAY)::BIGINT AS first_week,
       count(c.comment_id) FILTER (WHERE c.published_at < v.published_at)::BIGINT AS early,
       min(c.published_at) FILTER (WHERE c.published_at >= v.published_at) AS first_comment_at
FROM videos v LEFT JOIN comments c ON c.video_id = v.video_id AND c.is_valid = 1 AND c.published_at IS NOT NULL
WHERE v.published_at IS NOT NULL
GROUP BY v.video_id
