SELECT
    measure,
    count(*) FILTER (is_blank) AS blank,
    count(*) FILTER (NOT is_blank AND number = '') AS unparsable,
    count(*) FILTER (number <> '' AND value IS NULL) AS too_large,
    count(value) AS parsed,
    min(value) AS min_value,
    max(value) AS max_value,
    sum(value) AS sum_value
FROM (
    SELECT
        measure,
        coalesce(cell, '') SIMILAR TO '[\s\v\x85\pZ]*' AS is_blank,
        regexp_extract(
            replace(cell, ',', ''), '^[\s\v\x85\pZ]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1
        ) AS number,
        CASE
            WHEN starts_with(measure, 'total_') THEN TRY_CAST(number AS DECIMAL(20, 4))
            ELSE TRY_CAST(number AS DECIMAL(12, 4))
        END AS value
    FROM (SELECT DISTINCT * FROM export_rows)
    UNPIVOT INCLUDE NULLS (cell FOR measure IN (COLUMNS('^(year_|prev_|opening_|last_|closing_|price_|total_)')))
)
RIGHT JOIN unnest([
    'year_high', 'year_low', 'prev_closing_vwap', 'opening_price', 'last_transaction_price', 'closing_vwap',
    'price_change', 'closing_bid', 'closing_offer', 'total_shares_traded', 'total_value_traded'
]) AS measures(measure) USING (measure)
GROUP BY measure
