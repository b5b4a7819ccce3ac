SELECT * FROM {{venue_trades}} WHERE exchange = 'kraken'
