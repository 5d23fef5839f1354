SELECT
    share_code,
    date_trunc('month', trade_date)::DATE AS month_start,
    count(*) AS trading_days,
    first(closing_vwap ORDER BY trade_date) FILTER (closing_vwap IS NOT NULL) AS first_close,
    max(closing_vwap) AS high_close,
    min(closing_vwap) AS low_close,
    last(closing_vwap ORDER BY trade_date) FILTER (closing_vwap IS NOT NULL) AS last_close,
    sum(total_shares_traded) AS volume,
    sum(total_value_traded) AS value
FROM daily_trading
GROUP BY ALL
