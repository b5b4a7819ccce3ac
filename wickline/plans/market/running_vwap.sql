SELECT symbol, window_start,
    sum(volume) OVER so_far AS day_volume,
    sum(buy_volume) OVER so_far AS day_buy_volume,
    sum(sell_volume) OVER so_far AS day_sell_volume,
    if(day_volume > 0, sum(vwap * volume) OVER so_far / day_volume, close) AS day_vwap
FROM {{sound_candles}}
WINDOW so_far AS (
    PARTITION BY symbol, (window_start AT TIME ZONE 'UTC')::DATE ORDER BY window_start
)
