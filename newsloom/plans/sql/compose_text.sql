-- Title, one space, summary of every folded row.
WITH a AS (SELECT file_name, row_in_file, source_type, source, title,
       coalesce(link, url) AS url,
       coalesce(summary, description, selftext, text) AS summary,
       category
FROM landed_items)
SELECT file_name, row_in_file, coalesce(title, '') || ' ' || coalesce(summary, '') AS text FROM a
