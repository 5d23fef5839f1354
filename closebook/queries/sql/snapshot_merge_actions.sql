SELECT
    trade_date,
    count(*) FILTER (id IS NULL) AS inserted,
    count(quote.share_code) FILTER (provisional) AS updated,
    count(quote.share_code) FILTER (NOT provisional) AS blocked,
    count(*) FILTER (quote.share_code IS NULL) AS untouched
FROM last_quotes quote
FULL JOIN stored_rows USING (trade_date, share_code)
GROUP BY 1
