SELECT
    trade_date,
    share_code,
    closing_vwap,
    (closing_vwap - lag(closing_vwap) OVER series)::DOUBLE / (lag(closing_vwap) OVER series)::DOUBLE AS daily_return,
    CASE WHEN row_number() OVER series >= 20 THEN avg(closing_vwap) OVER (series ROWS 19 PRECEDING) END AS avg_close_20
FROM daily_trading
WHERE closing_vwap > 0
WINDOW series AS (PARTITION BY share_code ORDER BY trade_date)
