SELECT raw_code, repaired_code, feed_code, count(*) AS row_count
FROM daily_trading
JOIN code_cells ON raw_code = share_code
WHERE feed_code = '' OR feed_code <> repaired_code
GROUP BY ALL
