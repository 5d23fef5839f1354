SELECT origin, share_code, count(*) AS occurrences
FROM (
    SELECT 'export' AS origin, share_code FROM (SELECT DISTINCT * FROM export_lines)
    UNION ALL SELECT 'archive', share_code FROM archive_lines
    UNION ALL SELECT 'snapshot', share_code FROM feed_records
)
ANTI JOIN known_codes USING (share_code)
WHERE share_code <> ''
GROUP BY ALL
