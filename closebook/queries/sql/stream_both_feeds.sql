SELECT *, false AS from_feed FROM best_export_lines
UNION ALL BY NAME
SELECT *, true AS from_feed FROM last_quotes ANTI JOIN best_export_lines USING (trade_date, share_code)
