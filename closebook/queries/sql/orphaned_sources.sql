SELECT
    source_file,
    source_file IN (SELECT object_key FROM manifest_entries) AS in_manifest,
    count(line_no) AS archive_lines,
    min(trade_date) AS first_date,
    max(trade_date) AS last_date
FROM (
    (SELECT source_file FROM archive_rows UNION SELECT object_key FROM manifest_entries)
    EXCEPT SELECT object_key FROM export_files
)
LEFT JOIN archive_lines USING (source_file)
WHERE source_file IS NOT NULL
GROUP BY source_file
