-- Per source type, the rows of its latest batch on the latest batch day.
WITH s AS (SELECT *, strptime(regexp_extract(file_name, 'all_sources_(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                   coalesce(nullif(regexp_extract(file_name, '_(\d{4})\.', 1), ''), '0000'), '%Y-%m-%d %H%M') AS stamp
           FROM landed_items WHERE source_type IS NOT NULL),
d AS (SELECT max(stamp::DATE) AS day FROM s),
b AS (SELECT source_type, file_name, max(stamp) AS stamp FROM s, d WHERE stamp::DATE = d.day GROUP BY 1, 2),
w AS (SELECT source_type, arg_max(file_name, (stamp, file_name)) AS file_name FROM b GROUP BY 1)
SELECT s.* EXCLUDE (stamp) FROM s JOIN w USING (source_type, file_name)
