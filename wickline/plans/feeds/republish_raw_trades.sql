SELECT symbol AS msg_key, trade_id, exchange, symbol, price, quantity, side, trade_ts, ingest_ts
FROM (SELECT DISTINCT * FROM raw_trades)
WHERE isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity >= 0
