SELECT
    source_file,
    landed_at,
    count(*) AS line_count,
    count(*) FILTER (reason = 'no_code') AS no_code,
    count(*) FILTER (reason = 'no_date') AS no_date,
    count(*) FILTER (reason NOT IN ('no_code', 'no_date')) AS oversized,
    count(*) FILTER (reason IS NULL) - count(DISTINCT (trade_date, share_code)) FILTER (reason IS NULL) AS duplicates,
    count(DISTINCT (trade_date, share_code)) FILTER (reason IS NULL) AS kept
FROM (SELECT DISTINCT * FROM export_lines)
GROUP BY ALL
