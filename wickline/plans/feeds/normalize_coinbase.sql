SELECT * FROM {{venue_trades}} WHERE exchange = 'coinbase'
