WITH trades AS {{past_trades}}
SELECT symbol, window_start,
    if(s.symbol IS NULL, 'missing', 'differs') AS status,
    if(status = 'missing', NULL, concat_ws(',',
        if(abs(s.open - r.open) > 1e-9 * r.open, 'open', NULL),
        if(abs(s.high - r.high) > 1e-9 * r.high, 'high', NULL),
        if(abs(s.low - r.low) > 1e-9 * r.low, 'low', NULL),
        if(abs(s.close - r.close) > 1e-9 * r.close, 'close', NULL),
        if(abs(s.vwap - r.vwap) > 1e-9 * r.vwap, 'vwap', NULL),
        if(abs(s.volume - r.volume) > 1e-9 * r.volume, 'volume', NULL),
        if(abs(s.buy_volume - r.buy_volume) > 1e-9 * r.buy_volume, 'buy_volume', NULL),
        if(abs(s.sell_volume - r.sell_volume) > 1e-9 * r.sell_volume, 'sell_volume', NULL),
        if(abs(s.trade_count - r.trade_count) > 1e-9 * r.trade_count, 'trade_count', NULL)
    )) AS differing,
    s.trade_count AS stored_trades,
    r.trade_count AS rebuilt_trades
FROM {{minute_candles}} r LEFT JOIN candles s USING (symbol, window_start)
WHERE differing IS DISTINCT FROM ''
    AND window_start >= (SELECT min(window_start) FROM candles)
    AND window_start <= (SELECT max(window_start) FROM candles)
