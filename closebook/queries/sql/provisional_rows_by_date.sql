SELECT trade_date, count(*) AS row_count, count(*) FILTER (provisional) AS provisional_rows
FROM stored_rows
GROUP BY trade_date
