-- The dates that have an official row, numbered.
SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no
FROM stored_rows
WHERE NOT provisional
GROUP BY trade_date
