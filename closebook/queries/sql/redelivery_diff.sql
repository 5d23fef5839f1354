WITH pairs AS (
    SELECT source_file, lag(landed_at) OVER (PARTITION BY source_file ORDER BY landed_at) AS earlier_at, landed_at
    FROM (SELECT DISTINCT source_file, landed_at FROM export_rows)
    QUALIFY earlier_at IS NOT NULL
),
figures AS (
    SELECT
        source_file, landed_at AS delivered_at, trade_date, share_code, total_value_traded,
        [*COLUMNS('^(year_|prev_|opening_|last_|closing_|price_|total_)')] AS measures
    FROM best_of_deliveries
),
earlier AS (SELECT * FROM pairs JOIN figures USING (source_file) WHERE delivered_at = earlier_at),
later AS (SELECT * FROM pairs JOIN figures USING (source_file) WHERE delivered_at = landed_at)
SELECT
    source_file, landed_at, trade_date, share_code,
    CASE
        WHEN earlier.measures IS NULL THEN 'added' WHEN later.measures IS NULL THEN 'removed' ELSE 'changed'
    END AS change_kind,
    earlier.total_value_traded AS old_value,
    later.total_value_traded AS new_value
FROM earlier
FULL JOIN later USING (source_file, landed_at, trade_date, share_code)
WHERE earlier.measures IS DISTINCT FROM later.measures
