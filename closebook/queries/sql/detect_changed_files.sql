SELECT
    object_key,
    file.etag,
    entry.etag AS recorded_etag,
    CASE WHEN entry.etag IS NULL THEN 'new' WHEN entry.etag = file.etag THEN 'unchanged' ELSE 'changed' END AS status
FROM listed_exports file
LEFT JOIN manifest_entries entry USING (object_key)
