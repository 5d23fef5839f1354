SELECT share_code, count(*) AS trading_days FROM daily_trading GROUP BY ALL
