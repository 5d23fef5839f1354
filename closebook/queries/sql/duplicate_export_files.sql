SELECT
    object_key,
    min(object_key) OVER (PARTITION BY file_bytes) AS original_key,
    size_bytes,
    sha256(file_bytes) AS sha256
FROM export_files
SEMI JOIN listed_exports USING (object_key)
WHERE size_bytes > 0
QUALIFY object_key <> original_key
