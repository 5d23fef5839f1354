SELECT
    share_code,
    official_until,
    count(*) AS row_count,
    min(trade_date) AS first_date,
    max(trade_date) AS last_date,
    sum(total_value_traded) AS estimated_value
FROM (
    SELECT *, max(trade_date) FILTER (NOT provisional) OVER (PARTITION BY share_code) AS official_until FROM stored_rows
)
WHERE provisional AND trade_date < official_until
GROUP BY ALL
