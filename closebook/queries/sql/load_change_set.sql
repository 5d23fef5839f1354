WITH offered AS (
    SELECT *, [*COLUMNS('^(year_|prev_|opening_|last_|closing_|price_|total_)')] AS measures FROM last_archive_lines
),
held AS (
    SELECT *, [*COLUMNS('^(year_|prev_|opening_|last_|closing_|price_|total_)')] AS measures FROM stored_rows
)
SELECT
    trade_date,
    share_code,
    CASE
        WHEN id IS NULL THEN 'insert'
        WHEN (held.measures, held.source_file) IS NOT DISTINCT FROM (offered.measures, offered.source_file)
            THEN 'unchanged'
        WHEN provisional THEN 'settle'
        ELSE 'correct'
    END AS action,
    id AS stored_id,
    CASE
        WHEN id IS NOT NULL
        THEN len([n FOR n IN range(1, 12) IF held.measures[n] IS DISTINCT FROM offered.measures[n]])::INT
    END AS changed_measures
FROM offered
LEFT JOIN held USING (trade_date, share_code)
