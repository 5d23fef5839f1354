WITH official AS (
    SELECT *, false AS from_feed
    FROM valid_export_lines
    WHERE landed_at <= TIMESTAMPTZ '2026-09-15 00:00:00+00'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY trade_date, share_code
        ORDER BY total_value_traded DESC, source_file,
            year_high DESC, year_low DESC, prev_closing_vwap DESC, opening_price DESC, last_transaction_price DESC,
            closing_vwap DESC, price_change DESC, closing_bid DESC, closing_offer DESC, total_shares_traded DESC
    )
),
quoted AS (
    SELECT *, true AS from_feed
    FROM feed_records
    WHERE is_valid AND captured_at <= TIMESTAMPTZ '2026-09-15 00:00:00+00'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY trade_date, share_code ORDER BY captured_at DESC, payload_id DESC, record_no DESC
    )
)
SELECT
    trade_date, share_code, closing_vwap, price_change, total_shares_traded, total_value_traded, source_file, from_feed
FROM (
    SELECT * FROM official
    UNION ALL BY NAME
    SELECT * FROM quoted ANTI JOIN official USING (trade_date, share_code)
)
