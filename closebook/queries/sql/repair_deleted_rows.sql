SELECT id, trade_date, share_code, total_value_traded, source_file, survivor_id
FROM repair_outcomes
WHERE id <> survivor_id
