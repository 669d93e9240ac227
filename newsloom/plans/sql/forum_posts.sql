-- Posts of subreddit listings, one row per element of data.children, with the listing kind.
WITH p AS (
  SELECT DISTINCT ON (payload_id) payload_id, params, body FROM payloads
  WHERE source_type = 'reddit' AND http_status = 200 AND body IS NOT NULL
), items AS (
  SELECT payload_id, params, body, unnest(range(CAST(coalesce(json_array_length(body, '$.data.children'), 0) AS BIGINT))) AS i
  FROM p WHERE json_valid(body)
), c AS (
  SELECT payload_id, params, i, json_extract(body, '$.data.children[' || i || '].data') AS d FROM items
)
SELECT payload_id, CAST(i AS INTEGER) AS item_pos, params['subreddit'] AS subreddit, params['listing'] AS post_type,
       json_extract_string(d, '$.title') AS title, json_extract_string(d, '$.selftext') AS selftext,
       json_extract_string(d, '$.url') AS url, CAST(json_extract(d, '$.score') AS BIGINT) AS score,
       CAST(json_extract(d, '$.num_comments') AS BIGINT) AS num_comments,
       json_extract_string(d, '$.author') AS author,
       make_timestamp(CAST(CAST(json_extract(d, '$.created_utc') AS DOUBLE) * 1000000 AS BIGINT)) AS created_at
FROM c
