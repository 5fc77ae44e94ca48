-- top_negative_videos: reference statement over views named after the tables.
WITH vs AS (
WITH s AS (
SELECT c.video_id,
       count(*)::BIGINT AS total_comments,
       count(*) FILTER (WHERE coalesce(sentiment_label = 'POSITIVE', false))::BIGINT AS pos_count,
       count(*) FILTER (WHERE coalesce(sentiment_label = 'NEGATIVE', false))::BIGINT AS neg_count,
       count(*) FILTER (WHERE NOT coalesce(sentiment_label = 'POSITIVE', false) AND NOT coalesce(sentiment_label = 'NEGATIVE', false))::BIGINT AS neu_count,
       avg(CASE WHEN isnan(sentiment_score) THEN NULL ELSE sentiment_score END) AS avg_sentiment_score,
       (count(*) FILTER (WHERE coalesce(sentiment_label = 'POSITIVE', false)))::DOUBLE / count(*) AS pos_pct,
       (count(*) FILTER (WHERE coalesce(sentiment_label = 'NEGATIVE', false)))::DOUBLE / count(*) AS neg_pct,
       (count(*) FILTER (WHERE NOT coalesce(sentiment_label = 'POSITIVE', false) AND NOT coalesce(sentiment_label = 'NEGATIVE', false)))::DOUBLE / count(*) AS neu_pct
FROM comments c
WHERE c.is_valid = 1 AND c.video_id IS NOT NULL
GROUP BY c.video_id
)
SELECT s.*, v.channel_id, v.video_title
FROM s LEFT JOIN videos v ON v.video_id = s.video_id
)
SELECT channel_id, rank::INT AS rank, video_id, video_title, total_comments, neg_count, neg_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY neg_pct DESC, neg_count DESC, encode(video_id) ASC) AS rank
  FROM vs WHERE total_comments >= 20 AND channel_id IS NOT NULL
) WHERE rank <= 3
