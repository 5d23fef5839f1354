SELECT * FROM daily_trading WHERE length(share_code) <= 20 AND coalesce(length(source_file), 0) <= 100
