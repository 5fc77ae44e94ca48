-- like_weighted_sentiment: reference statement over views named after the tables.
SELECT video_id, count(*)::BIGINT AS valid_comments,
       sum(1 + coalesce(like_count, 0))::BIGINT AS total_weight,
       sum(CASE WHEN coalesce(sentiment_label = 'POSITIVE', false) THEN 1 + coalesce(like_count, 0) ELSE 0 END)::DOUBLE / sum(1 + coalesce(like_count, 0)) AS pos_weighted,
       sum(CASE WHEN coalesce(sentiment_label = 'NEGATIVE', false) THEN 1 + coalesce(like_count, 0) ELSE 0 END)::DOUBLE / sum(1 + coalesce(like_count, 0)) AS neg_weighted
FROM comments WHERE is_valid = 1 AND video_id IS NOT NULL GROUP BY video_id
