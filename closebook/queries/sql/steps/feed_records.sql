-- Every record of the usable payloads, typed, and whether it is valid.
SELECT
    payload_id, captured_at, record_no, trade_date,
    replace(upper(regexp_replace(replace(name, '*', ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), ' ', '')
        AS share_code,
    TRY_CAST(price AS DECIMAL(12, 4)) AS closing_vwap,
    TRY_CAST(change AS DECIMAL(12, 4)) AS price_change,
    TRY_CAST(volume AS DECIMAL(20, 4)) AS total_shares_traded,
    TRY(CAST(CAST(price AS DECIMAL(20, 12)) * CAST(volume AS DECIMAL(24, 8)) AS DECIMAL(20, 4))) AS total_value_traded,
    'api:' || provider || ':' || trade_date AS source_file,
    coalesce(share_code <> '', false) AS has_code,
    has_code AND length(share_code) <= 20 AND length(source_file) <= 100
        AND (price IS NULL OR closing_vwap IS NOT NULL)
        AND (change IS NULL OR price_change IS NOT NULL)
        AND (volume IS NULL OR total_shares_traded IS NOT NULL)
        AND (price IS NULL OR volume IS NULL OR total_value_traded IS NOT NULL) AS is_valid
FROM (
    SELECT
        * EXCLUDE (price, change, volume),
        regexp_extract_all(
            COLUMNS('^(price|change|volume)$'),
            '^[\s\v\x85\pZ]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1
        )[1]
    FROM (
        SELECT
            * EXCLUDE (record),
            record ->> 'name' AS name, record ->> 'price' AS price,
            record ->> 'change' AS change, record ->> 'volume' AS volume
        FROM (
            SELECT * EXCLUDE (records), unnest(records) AS record, generate_subscripts(records, 1)::INT AS record_no
            FROM parsed_payloads
        )
    )
)
