-- Rows in, unique fingerprints, duplicates, known to the ledger, new.
WITH a AS (SELECT file_name, row_in_file, source_type, source, title,
       coalesce(link, url) AS url,
       coalesce(summary, description, selftext, text) AS summary,
       category
FROM landed_items), h AS (SELECT md5(CASE WHEN source_type = 'twitter' THEN coalesce(summary, '')
                ELSE coalesce(title, '') || coalesce(url, '') END) AS content_hash FROM a),
u AS (SELECT DISTINCT content_hash FROM h)
SELECT (SELECT count(*) FROM h)::BIGINT AS rows_in,
       (SELECT count(*) FROM u)::BIGINT AS "unique",
       ((SELECT count(*) FROM h) - (SELECT count(*) FROM u))::BIGINT AS duplicates,
       (SELECT count(*) FROM u WHERE content_hash IN (SELECT content_hash FROM seen_hashes))::BIGINT AS seen,
       ((SELECT count(*) FROM u) - (SELECT count(*) FROM u WHERE content_hash IN (SELECT content_hash FROM seen_hashes)))::BIGINT AS new
