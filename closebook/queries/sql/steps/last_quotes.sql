-- The feed's last valid record for each key.
SELECT trade_date, share_code, closing_vwap, price_change, total_shares_traded, total_value_traded, source_file
FROM feed_records
WHERE is_valid
QUALIFY 1 = row_number() OVER (
    PARTITION BY trade_date, share_code ORDER BY captured_at DESC, payload_id DESC, record_no DESC
)
