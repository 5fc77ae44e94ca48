-- parse_channel_inputs: reference statement over views named after the tables.
WITH p AS (SELECT request_id, trim(channel_input, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS s FROM channel_requests),
r AS (
  SELECT request_id, s,
         s LIKE 'UC%' AND length(s) >= 10 AS is_id,
         contains(s, 'youtube.com') AND regexp_extract(s, '/channel/([^/?]+)', 1) <> '' AS by_path,
         contains(s, 'youtube.com') AS on_site
  FROM p
)
SELECT request_id,
       CASE WHEN is_id THEN s WHEN by_path THEN regexp_extract(s, '/channel/([^/?]+)', 1) END AS channel_id,
       CASE WHEN s IS NULL OR is_id OR by_path THEN NULL
            WHEN on_site AND contains(s, '/@') THEN string_split(s, '/@')[-1]
            WHEN on_site THEN string_split(s, '/')[-1]
            WHEN s LIKE '@%' THEN substr(s, 2)
            ELSE s END AS handle
FROM r
