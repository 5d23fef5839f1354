SELECT
    trade_date,
    share_code,
    quote.closing_vwap AS feed_close,
    line.closing_vwap AS official_close,
    feed_close - official_close AS close_gap,
    quote.total_value_traded AS feed_value,
    line.total_value_traded AS official_value,
    feed_value - official_value AS value_gap
FROM last_quotes quote
JOIN best_export_lines line USING (trade_date, share_code)
