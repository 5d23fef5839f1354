SELECT object_key, etag, row_count, processed_at FROM manifest_entries
