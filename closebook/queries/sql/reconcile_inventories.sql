SELECT
    'historical/' || rel_path AS object_key,
    offered.size_bytes AS source_size,
    held.size_bytes AS stored_size,
    CASE WHEN stored_size IS NULL THEN 'new' WHEN stored_size = source_size THEN 'skip' ELSE 'changed' END AS action
FROM staging_files offered
LEFT JOIN export_files held ON held.object_key = 'historical/' || rel_path
WHERE regexp_matches(rel_path, '\.(csv|xlsx|xls)$', 'i')
    AND NOT regexp_matches(rel_path, '(^|/)(\.[^/]*|complete_data\.csv)$')
