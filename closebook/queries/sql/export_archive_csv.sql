SELECT
    strftime(trade_date, '%d/%m/%Y') AS date_text,
    * EXCLUDE (id, loaded_at) REPLACE (nullif(share_code, '') AS share_code, nullif(source_file, '') AS source_file)
FROM daily_trading
