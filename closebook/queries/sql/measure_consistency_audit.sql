SELECT id, finding, trade_date, share_code
FROM (
    SELECT
        id, trade_date, share_code,
        price_change <> closing_vwap - prev_closing_vwap AS change_mismatch,
        closing_vwap > year_high AS above_year_high,
        closing_vwap < year_low AS below_year_low,
        closing_bid > closing_offer AS crossed_quotes,
        total_shares_traded < 0 AS negative_shares,
        total_value_traded < 0 AS negative_value
    FROM daily_trading
)
UNPIVOT (is_found FOR finding IN (COLUMNS(* EXCLUDE (id, trade_date, share_code))))
WHERE is_found
