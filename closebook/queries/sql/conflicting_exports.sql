SELECT
    trade_date, share_code, count(*) AS file_count,
    min(closing_vwap) AS min_close, max(closing_vwap) AS max_close,
    min(total_value_traded) AS min_value, max(total_value_traded) AS max_value
FROM (
    SELECT * FROM valid_export_lines
    QUALIFY 1 = row_number() OVER (
        PARTITION BY trade_date, share_code, source_file ORDER BY total_value_traded DESC, closing_vwap DESC
    )
)
GROUP BY trade_date, share_code
HAVING count(DISTINCT closing_vwap) > 1 OR count(DISTINCT total_value_traded) > 1
