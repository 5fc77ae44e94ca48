-- key_integrity: reference statement over views named after the tables.
SELECT 'channels' AS table_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE channel_id IS NULL)::BIGINT AS null_keys,
       (count(channel_id) - count(DISTINCT channel_id))::BIGINT AS duplicate_keys,
       0::BIGINT AS null_parents, 0::BIGINT AS orphans
FROM channels
UNION ALL
SELECT 'videos', count(*)::BIGINT,
       count(*) FILTER (WHERE video_id IS NULL)::BIGINT,
       (count(video_id) - count(DISTINCT video_id))::BIGINT,
       count(*) FILTER (WHERE channel_id IS NULL)::BIGINT,
       count(*) FILTER (WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT channel_id FROM channels WHERE channel_id IS NOT NULL))::BIGINT
FROM videos
UNION ALL
SELECT 'comments', count(*)::BIGINT,
       count(*) FILTER (WHERE comment_id IS NULL)::BIGINT,
       (count(comment_id) - count(DISTINCT comment_id))::BIGINT,
       count(*) FILTER (WHERE video_id IS NULL)::BIGINT,
       count(*) FILTER (WHERE video_id IS NOT NULL AND video_id NOT IN (SELECT video_id FROM videos WHERE video_id IS NOT NULL))::BIGINT
FROM comments
