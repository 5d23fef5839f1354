WITH runs AS (
    SELECT DISTINCT date_trunc('month', make_timestamp(epoch_us(landed_at)))::DATE AS run_month FROM export_rows
),
landed AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(landed_at)))::DATE AS landed_month FROM valid_export_lines
),
archives AS (
    SELECT
        run_month,
        bool_or(landed_month = run_month) AS is_incoming,
        bool_or(landed_month < run_month) AS was_archived,
        max(total_value_traded) FILTER (landed_month < run_month) AS old_value,
        max(total_value_traded) AS new_value
    FROM runs
    JOIN landed ON landed_month <= run_month
    GROUP BY run_month, trade_date, share_code
)
SELECT
    run_month,
    count(*) FILTER (is_incoming) AS incoming_keys,
    count(*) FILTER (NOT was_archived) AS inserted,
    count(*) FILTER (was_archived AND new_value IS DISTINCT FROM old_value) AS raised,
    count(is_incoming) AS archive_keys,
    sum(new_value) AS archive_value
FROM runs
LEFT JOIN archives USING (run_month)
GROUP BY run_month
