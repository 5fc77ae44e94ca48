-- replay_comment_paging: reference statement over views named after the tables.
WITH RECURSIVE p AS (SELECT DISTINCT * FROM comment_pages),
h AS (
  SELECT run_id, request_id, page_no, page_token, fetched_at, error IS NOT NULL AS failed,
         CASE WHEN error IS NULL THEN from_json(body, '{"nextPageToken":"VARCHAR","items":[{"snippet":{"topLevelComment":{"id":"VARCHAR","snippet":{"authorDisplayName":"VARCHAR","textDisplay":"VARCHAR","likeCount":"BIGINT","publishedAt":"VARCHAR"}}}}]}').nextPageToken END AS next_token,
         CASE WHEN error IS NULL THEN coalesce(len(from_json(body, '{"nextPageToken":"VARCHAR","items":[{"snippet":{"topLevelComment":{"id":"VARCHAR","snippet":{"authorDisplayName":"VARCHAR","textDisplay":"VARCHAR","likeCount":"BIGINT","publishedAt":"VARCHAR"}}}}]}').items), 0) ELSE 0 END AS n_items
  FROM p
), pick AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, request_id, page_token
                                              ORDER BY fetched_at, page_no, next_token NULLS FIRST) AS rn FROM h) WHERE rn = 1
), start AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, request_id ORDER BY fetched_at, next_token NULLS FIRST) AS r2
                 FROM h WHERE page_no = 0 AND page_token IS NULL) WHERE r2 = 1
), walk AS (
  SELECT run_id, request_id, 1 AS pages, CASE WHEN failed THEN 0 ELSE least(n_items, 500) END AS items,
         [page_token] AS visited, next_token,
         CASE WHEN failed THEN 'error' WHEN n_items >= 500 THEN 'cap' WHEN next_token IS NULL THEN 'end' END AS reason
  FROM start
  UNION ALL
  SELECT w.run_id, w.request_id,
         CASE WHEN k.page_no IS NULL OR list_contains(w.visited, k.page_token) THEN w.pages ELSE w.pages + 1 END,
         CASE WHEN k.page_no IS NULL OR list_contains(w.visited, k.page_token) OR k.failed THEN w.items
              ELSE least(w.items + k.n_items, 500) END,
         list_append(w.visited, k.page_token), k.next_token,
         CASE WHEN k.page_no IS NULL OR list_contains(w.visited, k.page_token) THEN 'missing'
              WHEN k.failed THEN 'error' WHEN w.items + k.n_items >= 500 THEN 'cap'
              WHEN k.next_token IS NULL THEN 'end' END
  FROM walk w LEFT JOIN pick k ON k.run_id = w.run_id AND k.request_id = w.request_id AND k.page_token = w.next_token
  WHERE w.reason IS NULL
)
SELECT run_id, request_id AS video_id, pages::INT AS pages_followed, items::BIGINT AS items_followed, reason AS end_reason
FROM walk WHERE reason IS NOT NULL
