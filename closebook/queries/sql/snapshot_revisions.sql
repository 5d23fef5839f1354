WITH captures AS (
    SELECT *, [closing_vwap, price_change, total_shares_traded] AS quote
    FROM feed_records
    WHERE is_valid
    QUALIFY record_no = max(record_no) OVER (PARTITION BY payload_id, share_code)
),
changes AS (
    SELECT *, quote IS DISTINCT FROM lag(quote) OVER history AS is_new
    FROM captures
    WINDOW history AS (PARTITION BY trade_date, share_code ORDER BY captured_at, payload_id)
),
numbered AS (
    SELECT *, (count(*) FILTER (is_new) OVER history)::INT AS revision_no
    FROM changes
    WINDOW history AS (PARTITION BY trade_date, share_code ORDER BY captured_at, payload_id)
)
SELECT
    trade_date, share_code, revision_no, closing_vwap, price_change, total_shares_traded,
    count(*) AS captures,
    min(captured_at) AS valid_from,
    lead(min(captured_at)) OVER (PARTITION BY trade_date, share_code ORDER BY revision_no) AS valid_to
FROM numbered
GROUP BY trade_date, share_code, revision_no, closing_vwap, price_change, total_shares_traded
