-- First five merged rows in arrival order.
SELECT file_name, row_in_file, title FROM landed_items ORDER BY file_name, row_in_file LIMIT 5
