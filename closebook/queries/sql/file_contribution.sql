SELECT
    source_file,
    count(place) AS offered_keys,
    count(*) FILTER (place = 1) AS won_keys,
    count(*) FILTER (files = 1) AS sole_keys
FROM (SELECT DISTINCT source_file FROM export_rows)
LEFT JOIN (
    SELECT
        source_file,
        row_number() OVER (same_key ORDER BY max(total_value_traded) DESC, source_file) AS place,
        count(*) OVER same_key AS files
    FROM valid_export_lines
    GROUP BY source_file, trade_date, share_code
    WINDOW same_key AS (PARTITION BY trade_date, share_code)
) USING (source_file)
GROUP BY source_file
