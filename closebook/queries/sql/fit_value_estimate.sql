SELECT
    share_code,
    count(*) FILTER (trains) AS train_rows,
    sum(x * y::DOUBLE) FILTER (trains) / sum(x * x) FILTER (trains) AS factor,
    count(*) FILTER (NOT trains) AS test_rows,
    sum(y) FILTER (NOT trains) AS actual_value,
    factor * sum(x) FILTER (NOT trains) AS predicted_value
FROM (
    SELECT
        share_code,
        trade_date < DATE '2026-01-01' AS trains,
        closing_vwap::DOUBLE * total_shares_traded::DOUBLE AS x,
        total_value_traded AS y
    FROM stored_rows
    WHERE NOT provisional AND closing_vwap > 0 AND total_shares_traded > 0 AND total_value_traded > 0
)
GROUP BY share_code
HAVING bool_or(trains)
