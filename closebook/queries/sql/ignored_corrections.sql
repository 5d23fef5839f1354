SELECT
    trade_date,
    share_code,
    max(total_value_traded) OVER (PARTITION BY trade_date, share_code) AS kept_value,
    total_value_traded AS latest_value,
    source_file,
    landed_at
FROM best_of_deliveries
QUALIFY 1 = row_number() OVER (PARTITION BY trade_date, share_code ORDER BY landed_at DESC, source_file)
    AND kept_value IS NOT NULL AND (latest_value IS NULL OR latest_value < kept_value)
