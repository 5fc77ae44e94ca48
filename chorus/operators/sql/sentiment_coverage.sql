-- sentiment_coverage: reference statement over views named after the tables.
SELECT count(*)::BIGINT AS comments,
       count(*) FILTER (WHERE sentiment_label IS NOT NULL AND (CASE WHEN isnan(sentiment_score) THEN NULL ELSE sentiment_score END) IS NOT NULL)::BIGINT AS covered,
       CASE WHEN count(*) = 0 THEN NULL ELSE
         (count(*) FILTER (WHERE sentiment_label IS NOT NULL AND (CASE WHEN isnan(sentiment_score) THEN NULL ELSE sentiment_score END) IS NOT NULL))::DOUBLE / count(*) END AS coverage,
       count(*) FILTER (WHERE is_valid = 1)::BIGINT AS valid_rows
FROM comments
