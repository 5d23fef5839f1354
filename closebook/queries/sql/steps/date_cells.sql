-- Every date cell of the exports and the archive, with the day that it stands for.
SELECT daily_date, CAST(CASE
    WHEN cell SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(cell, '%d/%m/%Y')
    WHEN cell SIMILAR TO '\d\d?-\d\d?-\d{4}' THEN try_strptime(cell, '%d-%m-%Y')
    WHEN cell SIMILAR TO '\d\d?\.\d\d?\.\d{4}' THEN try_strptime(cell, '%d.%m.%Y')
    WHEN cell SIMILAR TO '\d\d?-[A-Za-z]{3}-\d{4}' THEN try_strptime(cell, '%d-%b-%Y')
    WHEN cell SIMILAR TO '\d\d?/\d\d?/\d\d' THEN try_strptime(cell[:-3] || '20' || cell[-2:], '%d/%m/%Y')
    WHEN cell SIMILAR TO '\d{4}-\d\d?-\d\d?( ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d)?'
        THEN try_strptime(split_part(cell, ' ', 1), '%Y-%m-%d')
END AS DATE) AS trade_date
FROM (
    SELECT daily_date, regexp_replace(daily_date, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS cell
    FROM (SELECT daily_date FROM export_rows UNION SELECT daily_date FROM archive_rows)
)
