-- Posts of social search responses, one row per element of data; absent metrics are 0.
WITH p AS (
  SELECT DISTINCT ON (payload_id) payload_id, params, body FROM payloads
  WHERE source_type = 'twitter' AND http_status = 200 AND body IS NOT NULL
), items AS (
  SELECT payload_id, params, body, unnest(range(CAST(coalesce(json_array_length(body, '$.data'), 0) AS BIGINT))) AS i
  FROM p WHERE json_valid(body)
), t AS (
  SELECT payload_id, params, i, json_extract(body, '$.data[' || i || ']') AS t FROM items
)
SELECT payload_id, CAST(i AS INTEGER) AS item_pos, params['query'] AS query,
       json_extract_string(t, '$.text') AS text,
       TRY_CAST(json_extract_string(t, '$.created_at') AS TIMESTAMPTZ) AS created_at,
       json_extract_string(t, '$.author_id') AS author_id, json_extract_string(t, '$.lang') AS lang,
       coalesce(CAST(json_extract(t, '$.public_metrics.retweet_count') AS BIGINT), 0) AS retweet_count,
       coalesce(CAST(json_extract(t, '$.public_metrics.like_count') AS BIGINT), 0) AS like_count,
       NOT coalesce(list_has_any(json_extract_string(t, '$.referenced_tweets[*].type'),
                                 ['retweeted', 'quoted', 'replied_to']), false) AS is_original
FROM t
