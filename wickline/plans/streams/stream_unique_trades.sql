SELECT trade_id, exchange, symbol, price, quantity, side, event_time FROM {{live_trades}}
