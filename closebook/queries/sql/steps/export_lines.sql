-- Every export line with its key, its typed measures and the reason, if any, why it is not valid.
WITH numbers AS (
    SELECT
        landed_at, line_no, source_file, daily_date, share_code AS raw_code,
        regexp_extract(
            replace(COLUMNS('^(year_|prev_|opening_|last_|closing_|price_|total_)'), ',', ''),
            '^[\s\v\x85\pZ]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1
        )
    FROM export_rows
),
listed AS (
    SELECT *, [*COLUMNS('^(year_|prev_|opening_|last_|closing_|price_)')] AS prices, [*COLUMNS('^total_')] AS totals
    FROM numbers
)
SELECT
    landed_at, line_no,
    trade_date,
    export_code AS share_code,
    TRY_CAST(COLUMNS('^(year_|prev_|opening_|last_|closing_|price_)') AS DECIMAL(12, 4)),
    TRY_CAST(COLUMNS('^total_') AS DECIMAL(20, 4)),
    source_file,
    CASE
        WHEN coalesce(export_code, '') = '' THEN 'no_code'
        WHEN trade_date IS NULL THEN 'no_date'
        WHEN length(export_code) > 20 THEN 'long_code'
        WHEN length(source_file) > 100 THEN 'long_source'
        WHEN [] <> [n FOR n IN prices IF n <> '' AND TRY_CAST(n AS DECIMAL(12, 4)) IS NULL]
            OR [] <> [n FOR n IN totals IF n <> '' AND TRY_CAST(n AS DECIMAL(20, 4)) IS NULL]
            THEN 'large_measure'
    END AS reason
FROM listed
LEFT JOIN date_cells USING (daily_date)
LEFT JOIN code_cells USING (raw_code)
