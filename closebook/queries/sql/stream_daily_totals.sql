SELECT
    trade_date,
    count(*) AS stocks,
    count(*) FILTER (total_value_traded > 0) AS traded_stocks,
    sum(total_value_traded) AS value
FROM best_export_lines
GROUP BY trade_date
