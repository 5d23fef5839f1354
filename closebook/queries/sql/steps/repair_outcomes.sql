-- Each stored row with its repaired code and the id of the row that survives for that code and day.
SELECT daily_trading.*, repaired_code, first_value(id) OVER (
    PARTITION BY trade_date, repaired_code
    ORDER BY coalesce(total_value_traded, 0) DESC, share_code <> repaired_code DESC, id
) AS survivor_id
FROM daily_trading
JOIN code_cells ON raw_code = share_code
