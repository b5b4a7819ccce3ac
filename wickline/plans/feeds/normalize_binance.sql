SELECT * EXCLUDE (entry_no) FROM {{venue_trades}} WHERE exchange = 'binance'
