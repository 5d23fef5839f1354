"""Market reports, data quality audits for each input, and models fitted on historical data."""
