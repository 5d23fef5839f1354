SELECT
    yr,
    row_number() OVER (PARTITION BY yr ORDER BY value DESC, share_code)::INT AS place,
    share_code,
    value,
    value::DOUBLE / nullif(sum(value) OVER (PARTITION BY yr), 0)::DOUBLE AS market_share
FROM (SELECT year(trade_date)::INT AS yr, share_code, sum(total_value_traded) AS value FROM daily_trading GROUP BY ALL)
WHERE value IS NOT NULL
QUALIFY place <= 10
