-- monthly_channel_sentiment: reference statement over views named after the tables.
SELECT v.channel_id, date_trunc('month', timezone('UTC', c.published_at))::DATE AS month,
       count(*)::BIGINT AS comments,
       count(*) FILTER (WHERE coalesce(c.sentiment_label = 'POSITIVE', false))::BIGINT AS pos_count,
       count(*) FILTER (WHERE coalesce(c.sentiment_label = 'NEGATIVE', false))::BIGINT AS neg_count,
       count(*) FILTER (WHERE NOT coalesce(c.sentiment_label = 'POSITIVE', false) AND NOT coalesce(c.sentiment_label = 'NEGATIVE', false))::BIGINT AS neu_count,
       (count(*) FILTER (WHERE coalesce(c.sentiment_label = 'POSITIVE', false)))::DOUBLE / count(*) AS pos_pct,
       avg(CASE WHEN isnan(c.sentiment_score) THEN NULL ELSE c.sentiment_score END) AS avg_sentiment_score
FROM comments c JOIN videos v ON v.video_id = c.video_id
WHERE c.is_valid = 1 AND c.published_at IS NOT NULL
GROUP BY 1, 2
