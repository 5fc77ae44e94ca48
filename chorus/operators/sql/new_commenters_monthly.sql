-- new_commenters_monthly: reference statement over views named after the tables.
WITH a AS (
  SELECT v.channel_id, c.author_name, date_trunc('month', timezone('UTC', c.published_at))::DATE AS month
  FROM comments c JOIN videos v ON v.video_id = c.video_id
  WHERE c.author_name IS NOT NULL AND c.published_at IS NOT NULL AND v.channel_id IS NOT NULL
), f AS (SELECT channel_id, author_name, min(month) AS first_month FROM a GROUP BY ALL)
SELECT a.channel_id, a.month, count(DISTINCT a.author_name)::BIGINT AS active_authors,
       count(DISTINCT a.author_name) FILTER (WHERE f.first_month = a.month)::BIGINT AS new_authors,
       (count(DISTINCT a.author_name) - count(DISTINCT a.author_name) FILTER (WHERE f.first_month = a.month))::BIGINT AS returning_authors
FROM a JOIN f USING (channel_id, author_name)
GROUP BY a.channel_id, a.month
