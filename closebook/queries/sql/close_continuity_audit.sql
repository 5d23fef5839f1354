SELECT
    stated.id, stated.trade_date, stated.share_code, stated.prev_closing_vwap,
    earlier.trade_date AS prior_date,
    earlier.closing_vwap AS prior_close,
    stated.prev_closing_vwap - earlier.closing_vwap AS close_gap
FROM daily_trading stated
ASOF JOIN market_days ON stated.trade_date > market_days.trade_date
JOIN daily_trading earlier ON earlier.trade_date = market_days.trade_date AND earlier.share_code = stated.share_code
WHERE stated.prev_closing_vwap <> earlier.closing_vwap
