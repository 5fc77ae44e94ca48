-- channel_report: reference statement over views named after the tables.
WITH cs AS (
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
SELECT channel_id,
       sum(total_comments)::BIGINT AS total_comments,
       sum(pos_count)::BIGINT AS pos_count,
       sum(neg_count)::BIGINT AS neg_count,
       sum(neu_count)::BIGINT AS neu_count,
       sum(pos_count)::DOUBLE / sum(total_comments) AS pos_pct,
       sum(neg_count)::DOUBLE / sum(total_comments) AS neg_pct,
       sum(neu_count)::DOUBLE / sum(total_comments) AS neu_pct
FROM vs GROUP BY channel_id
)
SELECT c.channel_id,
       'Analyzed channel ''' || coalesce(c.channel_title, '') || ''' (' || c.channel_id || '). ' ||
       CASE WHEN cs.total_comments IS NULL THEN 'No comments found for the latest videos.'
            ELSE 'Total comments: ' || cs.total_comments::VARCHAR ||
                 ', Positive: ' || printf('%.1f', cs.pos_pct * 100) ||
                 '%, Negative: ' || printf('%.1f', cs.neg_pct * 100) ||
                 '%, Neutral: ' || printf('%.1f', cs.neu_pct * 100) || '%.' END AS report
FROM channels c LEFT JOIN cs ON cs.channel_id = c.channel_id
