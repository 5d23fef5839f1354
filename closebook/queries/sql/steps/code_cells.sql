-- Every code cell of the exports, the archive and the fact table, as the three cleaners read it.
SELECT
    raw_code,
    replace(upper(regexp_replace(replace(raw_code, '*', ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), ' ', '')
        AS feed_code,
    CASE
        WHEN lower(regexp_replace(raw_code, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) IN ('nan', 'none', 'n/a', '-')
        THEN '' ELSE feed_code
    END AS export_code,
    upper(regexp_replace(raw_code, '[* ]', '', 'g')) AS repaired_code
FROM (
    SELECT share_code AS raw_code FROM export_rows
    UNION SELECT share_code FROM archive_rows
    UNION SELECT share_code FROM daily_trading
)
