SELECT
    dirty.id AS dirty_id,
    trade_date,
    dirty.share_code AS dirty_code,
    dirty.total_value_traded AS dirty_value,
    clean.id AS clean_id,
    clean.share_code AS clean_code,
    clean.total_value_traded AS clean_value,
    if(ifnull(dirty_value, 0) < ifnull(clean_value, 0), dirty_id, clean_id) AS loser_id
FROM repair_outcomes dirty
JOIN repair_outcomes clean USING (trade_date, repaired_code)
WHERE dirty.share_code <> repaired_code AND clean.share_code = repaired_code
