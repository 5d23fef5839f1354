SELECT
    provider,
    make_timestamp(epoch_us(payload.captured_at))::DATE AS capture_day,
    count(DISTINCT payload_id) AS payloads,
    count(*) FILTER (records IS NULL) AS unusable,
    count(record_no) AS received,
    count(*) FILTER (is_valid) AS mapped
FROM parsed_payloads payload
LEFT JOIN feed_records USING (payload_id)
GROUP BY ALL
