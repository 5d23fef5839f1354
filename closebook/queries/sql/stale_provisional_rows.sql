SELECT
    id, trade_date, share_code,
    lag(trade_date) OVER series AS repeats_date,
    isodow(trade_date) > 5 AS on_weekend,
    total_value_traded
FROM stored_rows
WINDOW series AS (PARTITION BY share_code ORDER BY trade_date)
QUALIFY provisional AND total_shares_traded > 0
    AND total_shares_traded = lag(total_shares_traded) OVER series
    AND closing_vwap IS NOT DISTINCT FROM lag(closing_vwap) OVER series
    AND price_change IS NOT DISTINCT FROM lag(price_change) OVER series
