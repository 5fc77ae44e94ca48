-- author_sentiment_profile: reference statement over views named after the tables.
SELECT author_name, count(*)::BIGINT AS valid_comments,
       (count(*) FILTER (WHERE coalesce(sentiment_label = 'POSITIVE', false)))::DOUBLE / count(*) AS pos_share,
       (count(*) FILTER (WHERE coalesce(sentiment_label = 'NEGATIVE', false)))::DOUBLE / count(*) AS neg_share,
       avg(CASE WHEN isnan(sentiment_score) THEN NULL ELSE sentiment_score END) AS avg_sentiment_score
FROM comments WHERE is_valid = 1 AND author_name IS NOT NULL
GROUP BY author_name HAVING count(*) >= 5
