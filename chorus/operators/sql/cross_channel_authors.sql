-- cross_channel_authors: reference statement over views named after the tables.
SELECT c.author_name, count(DISTINCT v.channel_id)::BIGINT AS channels, count(*)::BIGINT AS comments,
       count(*) FILTER (WHERE c.is_valid = 1)::BIGINT AS valid_comments,
       CASE WHEN count(*) FILTER (WHERE c.is_valid = 1) = 0 THEN NULL ELSE
         (count(*) FILTER (WHERE c.is_valid = 1 AND coalesce(c.sentiment_label = 'NEGATIVE', false)))::DOUBLE / count(*) FILTER (WHERE c.is_valid = 1) END AS neg_share
FROM comments c JOIN videos v ON v.video_id = c.video_id
WHERE c.author_name IS NOT NULL AND v.channel_id IS NOT NULL
GROUP BY c.author_name HAVING count(DISTINCT v.channel_id) >= 2
