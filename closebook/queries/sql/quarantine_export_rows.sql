SELECT DISTINCT source_file, landed_at, line_no, reason, export_rows.* EXCLUDE (source_file, landed_at, line_no)
FROM export_rows
JOIN export_lines USING (source_file, landed_at, line_no)
WHERE reason IS NOT NULL
