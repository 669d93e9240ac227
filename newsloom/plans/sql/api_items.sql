-- Articles of headline-API responses with status ok, one row per element of articles.
WITH p AS (
  SELECT DISTINCT ON (payload_id) payload_id, params, body FROM payloads
  WHERE source_type = 'newsapi' AND http_status = 200 AND body IS NOT NULL
), ok AS (
  SELECT * FROM p WHERE json_valid(body) AND json_extract_string(body, '$.status') = 'ok'
), items AS (
  SELECT payload_id, params, body, unnest(range(CAST(coalesce(json_array_length(body, '$.articles'), 0) AS BIGINT))) AS i FROM ok
), a AS (
  SELECT payload_id, params, i, json_extract(body, '$.articles[' || i || ']') AS a FROM items
)
SELECT payload_id, CAST(i AS INTEGER) AS item_pos,
       coalesce(json_extract_string(a, '$.source.name'), 'Unknown') AS source,
       params['country'] AS country, params['category'] AS category,
       json_extract_string(a, '$.title') AS title, json_extract_string(a, '$.description') AS description,
       json_extract_string(a, '$.url') AS url, json_extract_string(a, '$.publishedAt') AS publishedAt,
       json_extract_string(a, '$.content') AS content, json_extract_string(a, '$.urlToImage') AS urlToImage
FROM a
