SELECT * EXCLUDE (repaired_code, survivor_id) REPLACE (repaired_code AS share_code)
FROM repair_outcomes
WHERE id = survivor_id
