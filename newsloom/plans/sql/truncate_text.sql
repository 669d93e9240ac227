-- Summary capped at 500 and 200 characters, title at 60.
WITH a AS (SELECT file_name, row_in_file, source_type, source, title,
       coalesce(link, url) AS url,
       coalesce(summary, description, selftext, text) AS summary,
       category
FROM landed_items)
SELECT file_name, row_in_file, substring(summary, 1, 500) AS summary_500, substring(summary, 1, 200) AS classify_200,
       substring(title, 1, 60) AS preview_60 FROM a
