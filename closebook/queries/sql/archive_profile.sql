SELECT
    count(*) AS row_count,
    count(*) - count(trade_date) AS undated_rows,
    min(trade_date) AS first_date,
    max(trade_date) AS last_date,
    count(DISTINCT trade_date) AS trading_days,
    count(DISTINCT share_code) AS stocks
FROM archive_rows
LEFT JOIN date_cells USING (daily_date)
