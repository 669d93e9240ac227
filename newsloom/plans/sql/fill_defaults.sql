-- Missing source, country, title and summary filled with defaults.
SELECT file_name, row_in_file, coalesce(source, 'Unknown') AS source, coalesce(country, 'Unknown') AS country,
       coalesce(title, 'No Title') AS title, coalesce(summary, 'No Summary') AS summary
FROM landed_items
