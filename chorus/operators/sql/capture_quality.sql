-- capture_quality: reference statement over views named after the tables.
SELECT v.channel_id,
       count(DISTINCT v.video_id)::BIGINT AS videos_fetched,
       count(c.comment_id)::BIGINT AS comments_stored,
       count(c.comment_id) FILTER (WHERE trim(replace(coalesce(c.comment_text, ''), chr(10), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> '')::BIGINT AS non_empty,
       count(c.comment_id) FILTER (WHERE trim(replace(coalesce(c.comment_text, ''), chr(10), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> '' AND c.sentiment_label IS NOT NULL)::BIGINT AS labelled,
       CASE WHEN count(c.comment_id) FILTER (WHERE trim(replace(coalesce(c.comment_text, ''), chr(10), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> '') = 0 THEN NULL ELSE
         (count(c.comment_id) FILTER (WHERE trim(replace(coalesce(c.comment_text, ''), chr(10), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> '' AND c.sentiment_label IS NOT NULL))::DOUBLE
         / count(c.comment_id) FILTER (WHERE trim(replace(coalesce(c.comment_text, ''), chr(10), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> '') END AS labelled_share
FROM videos v LEFT JOIN comments c ON c.video_id = v.video_id
GROUP BY v.channel_id
