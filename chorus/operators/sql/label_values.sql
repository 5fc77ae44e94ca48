-- label_values: reference statement over views named after the tables.
SELECT sentiment_label, is_valid, count(*)::BIGINT AS rows,
       coalesce(sentiment_label IN ('POSITIVE', 'NEGATIVE'), false) AS in_model_set
FROM comments GROUP BY sentiment_label, is_valid
