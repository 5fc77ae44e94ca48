-- comment_length_profile: reference statement over views named after the tables.
WITH l AS (
  SELECT v.channel_id, length(trim(replace(coalesce(c.comment_text, ''), chr(10), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS len,
         len(regexp_extract_all(trim(replace(coalesce(c.comment_text, ''), chr(10), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '[^\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS words
  FROM comments c JOIN videos v ON v.video_id = c.video_id WHERE c.is_valid = 1
)
SELECT channel_id, count(*)::BIGINT AS comments, avg(len) AS avg_chars, max(len)::BIGINT AS max_chars,
       count(*) FILTER (WHERE words > 400)::BIGINT AS long_comments
FROM l GROUP BY channel_id
