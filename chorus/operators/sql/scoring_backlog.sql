-- scoring_backlog: reference statement over views named after the tables.
SELECT comment_id, video_id,
       CASE WHEN sentiment_label IS NULL THEN 'no_label'
            WHEN sentiment_label NOT IN ('POSITIVE', 'NEGATIVE') THEN 'other_label'
            WHEN (CASE WHEN isnan(sentiment_score) THEN NULL ELSE sentiment_score END) IS NULL THEN 'no_score'
            WHEN coalesce(is_valid <> 1, true) THEN 'flag' END AS reason
FROM comments
WHERE trim(replace(coalesce(comment_text, ''), chr(10), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> ''
  AND (sentiment_label IS NULL OR sentiment_label NOT IN ('POSITIVE', 'NEGATIVE') OR (CASE WHEN isnan(sentiment_score) THEN NULL ELSE sentiment_score END) IS NULL OR coalesce(is_valid <> 1, true))
