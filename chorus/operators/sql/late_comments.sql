-- late_comments: reference statement over views named after the tables.
SELECT c.comment_id, c.video_id, c.published_at AS comment_published_at, v.published_at AS video_published_at,
       floor((epoch_us(v.published_at) - epoch_us(c.published_at)) / 1000000)::BIGINT AS lead_seconds
FROM comments c JOIN videos v ON v.video_id = c.video_id
WHERE c.published_at IS NOT NULL AND v.published_at IS NOT NULL AND c.published_at < v.published_at
