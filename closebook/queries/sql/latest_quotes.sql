SELECT
    share_code, trade_date, closing_vwap, price_change, provisional,
    ((SELECT max(trade_date) FROM daily_trading) - trade_date)::INT AS age_days
FROM known_codes
LEFT JOIN (
    SELECT * FROM stored_rows
    WHERE closing_vwap IS NOT NULL
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY share_code)
) USING (share_code)
