-- The export files among the stored objects.
SELECT
    object_key,
    regexp_extract(object_key, '[^/]*$') AS base_name,
    lower(regexp_extract(object_key, '\.([^.]*)$', 1)) AS suffix,
    trim(etag, '"') AS etag,
    size_bytes
FROM export_files
WHERE starts_with(object_key, 'historical/') AND suffix IN ('csv', 'xlsx', 'xls')
    AND NOT starts_with(base_name, '.') AND base_name <> 'complete_data.csv'
