SELECT raw_code, export_code, feed_code, repaired_code, count(DISTINCT (source_file, landed_at, line_no)) AS line_count
FROM export_rows
JOIN code_cells ON raw_code = share_code
GROUP BY ALL
