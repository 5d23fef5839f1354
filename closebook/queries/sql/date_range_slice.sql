SELECT * FROM daily_trading WHERE trade_date BETWEEN DATE '2025-10-01' AND DATE '2026-03-31'
