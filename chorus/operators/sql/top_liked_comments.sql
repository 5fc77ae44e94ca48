-- top_liked_comments: reference statement over views named after the tables.
SELECT video_id, rank::INT AS rank, comment_id, like_count, sentiment_label FROM (
  SELECT video_id, comment_id, like_count, sentiment_label,
         row_number() OVER (PARTITION BY video_id ORDER BY like_count DESC, encode(comment_id) ASC) AS rank
  FROM comments WHERE is_valid = 1 AND video_id IS NOT NULL AND like_count IS NOT NULL
) WHERE rank <= 5
