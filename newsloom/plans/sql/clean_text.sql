-- Lower-case letters and single spaces of title and summary.
WITH a AS (SELECT file_name, row_in_file, source_type, source, title,
       coalesce(link, url) AS url,
       coalesce(summary, description, selftext, text) AS summary,
       category
FROM landed_items)
SELECT file_name, row_in_file,
       trim(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(title, '') || ' ' || coalesce(summary, '')),
            '(https?://|www\.)\S*', ' ', 'g'), '[^\p{L}\p{M}\s]', ' ', 'g'), '\s+', ' ', 'g')) AS clean
FROM a
