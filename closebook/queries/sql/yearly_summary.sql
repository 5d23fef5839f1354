SELECT
    year(trade_date)::INT AS yr,
    count(*) AS row_count,
    count(DISTINCT trade_date) AS trading_days,
    count(DISTINCT share_code) AS stocks,
    sum(total_shares_traded) AS volume,
    sum(total_value_traded) AS value
FROM daily_trading
GROUP BY ALL
