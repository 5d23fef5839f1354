-- The valid archive line that a load takes for each key.
SELECT * EXCLUDE (line_no, reason)
FROM archive_lines
WHERE reason IS NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY trade_date, share_code)
