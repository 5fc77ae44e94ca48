-- prolific_authors: reference statement over views named after the tables.
WITH a AS (
  SELECT c.author_name, count(*) AS comments, count(DISTINCT c.video_id) AS videos, count(DISTINCT v.channel_id) AS channels,
         min(c.published_at) AS first_at, max(c.published_at) AS last_at
  FROM comments c LEFT JOIN videos v ON v.video_id = c.video_id
  WHERE c.author_name IS NOT NULL GROUP BY c.author_name
)
SELECT rank::INT AS rank, author_name, comments::BIGINT AS comments, videos::BIGINT AS videos, channels::BIGINT AS channels, first_at, last_at FROM (
  SELECT *, row_number() OVER (ORDER BY comments DESC, encode(author_name) ASC) AS rank FROM a
) WHERE rank <= 100
