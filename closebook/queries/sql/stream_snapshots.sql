WITH allowed AS (
    SELECT * FROM last_quotes
    ANTI JOIN (SELECT * FROM stored_rows WHERE NOT provisional) USING (trade_date, share_code)
)
SELECT * EXCLUDE (id, loaded_at) FROM daily_trading ANTI JOIN allowed USING (trade_date, share_code)
UNION ALL BY NAME
SELECT
    allowed.*, year_high, year_low, prev_closing_vwap, opening_price, last_transaction_price, closing_bid, closing_offer
FROM allowed
LEFT JOIN daily_trading USING (trade_date, share_code)
