-- Every payload with its trade date and, if it is usable, its records.
SELECT
    payload_id, captured_at, provider, trade_date,
    CASE
        WHEN trade_date IS NOT NULL AND [] = [item FOR item IN items IF json_type(item) <> 'OBJECT'] THEN items
    END AS records
FROM (
    SELECT
        *,
        CAST(CASE
            WHEN requested_date IS NULL THEN make_timestamp(epoch_us(captured_at))
            WHEN requested_date SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN try_strptime(requested_date, '%Y-%m-%d')
        END AS DATE) AS trade_date,
        CASE WHEN json_valid(payload) THEN payload END AS document,
        CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS items
    FROM snapshot_payloads
)
