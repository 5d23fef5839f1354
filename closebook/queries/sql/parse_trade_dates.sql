SELECT
    daily_date AS raw_date,
    trade_date,
    strftime(trade_date, '%d/%m/%Y') AS archive_text,
    count(DISTINCT (source_file, landed_at, line_no)) AS line_count
FROM export_rows
JOIN date_cells USING (daily_date)
GROUP BY ALL
