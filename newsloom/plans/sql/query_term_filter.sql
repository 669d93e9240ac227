-- Original English or French posts holding a search term as whole words, case-insensitively.
WITH posts AS (
  SELECT DISTINCT ON (payload_id) payload_id, body FROM payloads
  WHERE source_type = 'twitter' AND http_status = 200 AND body IS NOT NULL AND json_valid(body)
), items AS (
  SELECT payload_id, body, unnest(range(CAST(coalesce(json_array_length(body, '$.data'), 0) AS BIGINT))) AS i
  FROM posts
), t AS (
  SELECT payload_id, CAST(i AS INTEGER) AS item_pos, json_extract(body, '$.data[' || i || ']') AS t FROM items
), originals AS (
  SELECT payload_id, item_pos, lower(coalesce(json_extract_string(t, '$.text'), '')) AS text FROM t
  WHERE json_extract_string(t, '$.lang') IN ('en', 'fr')
    AND NOT coalesce(list_has_any(json_extract_string(t, '$.referenced_tweets[*].type'),
                                  ['retweeted', 'quoted', 'replied_to']), false)
)
SELECT s.term_id, o.payload_id, o.item_pos
FROM originals o JOIN search_terms s
  ON regexp_matches(o.text, '(^|[^\p{L}\p{M}])\Q' || lower(s.term) || '\E($|[^\p{L}\p{M}])')
