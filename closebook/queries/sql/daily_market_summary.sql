SELECT
    trade_date,
    count(*) AS stocks,
    count(*) FILTER (total_shares_traded > 0) AS traded_stocks,
    count(*) FILTER (price_change > 0) AS advancers,
    count(*) FILTER (price_change < 0) AS decliners,
    count(*) FILTER (price_change = 0) AS unchanged,
    sum(total_shares_traded) AS volume,
    sum(total_value_traded) AS value
FROM daily_trading
GROUP BY trade_date
