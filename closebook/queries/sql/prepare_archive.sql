SELECT * EXCLUDE (reason) FROM archive_lines WHERE reason IS NULL
