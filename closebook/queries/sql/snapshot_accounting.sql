SELECT
    payload_id,
    payload.trade_date,
    CASE
        WHEN payload.trade_date IS NULL THEN 'bad_date'
        WHEN bool_or(records IS NULL) THEN 'bad_payload'
        WHEN bool_or(is_valid) THEN 'ok'
        ELSE 'nothing_to_write'
    END AS status,
    count(record_no) AS received,
    count(*) FILTER (NOT has_code) AS skipped,
    count(*) FILTER (has_code AND NOT is_valid) AS oversized,
    count(*) FILTER (is_valid) AS mapped,
    count(DISTINCT share_code) FILTER (is_valid) AS stocks
FROM parsed_payloads payload
LEFT JOIN feed_records USING (payload_id)
GROUP BY payload_id, payload.trade_date
