SELECT
    trade_date,
    line.share_code,
    count(*) AS line_count,
    count(DISTINCT archive_rows.share_code) AS spellings,
    max(line_no) AS loaded_line_no,
    last(line.total_value_traded ORDER BY line_no) AS loaded_value,
    max(line.total_value_traded) AS highest_value
FROM archive_lines line
JOIN archive_rows USING (line_no)
WHERE reason IS NULL
GROUP BY trade_date, line.share_code
HAVING count(*) > 1
