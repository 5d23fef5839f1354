-- The fact table, with each row's provenance.
SELECT *, coalesce(starts_with(source_file, 'api:'), false) AS provisional FROM daily_trading
