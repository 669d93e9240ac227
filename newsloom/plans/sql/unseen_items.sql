-- Folded rows whose fingerprint is not in the ledger.
WITH a AS (SELECT file_name, row_in_file, source_type, source, title,
       coalesce(link, url) AS url,
       coalesce(summary, description, selftext, text) AS summary,
       category
FROM landed_items), h AS (SELECT file_name, row_in_file, md5(CASE WHEN source_type = 'twitter' THEN coalesce(summary, '')
                ELSE coalesce(title, '') || coalesce(url, '') END) AS content_hash FROM a)
SELECT h.file_name, h.row_in_file, h.content_hash FROM h
WHERE NOT EXISTS (SELECT 1 FROM seen_hashes s WHERE s.content_hash = h.content_hash)
