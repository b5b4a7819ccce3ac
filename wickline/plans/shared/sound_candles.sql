SELECT * FROM candles
WHERE isfinite(greatest(open, high, low, close, vwap, volume, buy_volume, sell_volume))
    AND least(open, high, low, close, vwap) > 0
    AND least(volume, buy_volume, sell_volume) >= 0
