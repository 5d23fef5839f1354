SELECT * EXCLUDE (captured_at, has_code, is_valid) FROM feed_records WHERE is_valid
