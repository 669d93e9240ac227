-- MD5 fingerprint of every folded merged-batch row.
WITH a AS (SELECT file_name, row_in_file, source_type, source, title,
       coalesce(link, url) AS url,
       coalesce(summary, description, selftext, text) AS summary,
       category
FROM landed_items)
SELECT file_name, row_in_file, md5(CASE WHEN source_type = 'twitter' THEN coalesce(summary, '')
                ELSE coalesce(title, '') || coalesce(url, '') END) AS content_hash FROM a
