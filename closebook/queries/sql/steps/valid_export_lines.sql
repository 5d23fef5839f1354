-- The export lines that may enter the table.
SELECT * EXCLUDE (line_no, reason) FROM export_lines WHERE reason IS NULL
