-- The best line for each key over all deliveries. DuckDB sorts nulls last in both directions.
SELECT * EXCLUDE (landed_at)
FROM valid_export_lines
QUALIFY 1 = row_number() OVER (
    PARTITION BY trade_date, share_code
    ORDER BY total_value_traded DESC, source_file,
        year_high DESC, year_low DESC, prev_closing_vwap DESC, opening_price DESC, last_transaction_price DESC,
        closing_vwap DESC, price_change DESC, closing_bid DESC, closing_offer DESC, total_shares_traded DESC
)
