SELECT
    payload_id,
    row_number() OVER (PARTITION BY payload_id ORDER BY record_no)::INT AS preview_no,
    share_code, closing_vwap, price_change, total_shares_traded
FROM feed_records
WHERE has_code
QUALIFY preview_no <= 3
