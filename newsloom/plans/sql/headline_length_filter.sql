-- Rows whose title is 15 to 300 characters long.
SELECT file_name, row_in_file, title FROM landed_items WHERE length(title) BETWEEN 15 AND 300
