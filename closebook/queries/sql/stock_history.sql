SELECT * FROM daily_trading WHERE share_code = 'VELQOR'
