WITH present AS (
    SELECT DISTINCT feed_code AS share_code, day_no
    FROM daily_trading
    JOIN code_cells ON raw_code = daily_trading.share_code
    JOIN market_days USING (trade_date)
    WHERE feed_code <> ''
),
missing AS (
    SELECT share_code, unnest(range(min(day_no), max(day_no))) AS day_no FROM present GROUP BY share_code
    EXCEPT SELECT * FROM present
)
SELECT share_code, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missing_days
FROM (SELECT *, day_no - row_number() OVER (PARTITION BY share_code ORDER BY day_no) AS run FROM missing)
JOIN market_days USING (day_no)
GROUP BY share_code, run
