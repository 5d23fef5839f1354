SELECT
    date_trunc('month', trade_date)::DATE AS month_start,
    count(*) AS feed_keys,
    count(lag_days) AS settled_keys,
    avg(lag_days) AS mean_lag_days,
    max(lag_days)::INT AS max_lag_days
FROM last_quotes
LEFT JOIN (
    SELECT trade_date, share_code, make_timestamp(epoch_us(min(landed_at)))::DATE - trade_date AS lag_days
    FROM valid_export_lines
    GROUP BY trade_date, share_code
) USING (trade_date, share_code)
GROUP BY ALL
