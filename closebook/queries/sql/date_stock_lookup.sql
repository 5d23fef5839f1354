SELECT *
FROM daily_trading
WHERE share_code IN (SELECT share_code FROM known_codes)
    AND trade_date IN (
        SELECT max(trade_date) FROM market_days GROUP BY date_trunc('month', trade_date)
    )
