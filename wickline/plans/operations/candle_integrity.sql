SELECT * FROM (
    SELECT symbol, window_start, unnest(if(
        list_bool_and([
            isfinite(x) FOR x IN [open, high, low, close, vwap, volume, buy_volume, sell_volume]
        ]),
        [
            if(epoch_us(window_start) % 60000000 <> 0
                OR window_end <> window_start + INTERVAL 1 MINUTE, 'bad_window', NULL),
            if(low <= 0 OR least(open, close) < low OR greatest(open, close) > high,
                'bad_range', NULL),
            if(vwap < low * (1 - 1e-9) OR vwap > high * (1 + 1e-9), 'bad_vwap', NULL),
            if(least(volume, buy_volume, sell_volume) < 0 OR trade_count < 1, 'bad_amount', NULL),
            if(abs(buy_volume + sell_volume - volume) > 1e-9 * abs(volume), 'side_mismatch', NULL),
            if(symbol <> upper(symbol), 'symbol_case', NULL)
        ],
        ['not_finite']
    )) AS problem
    FROM candles
)
WHERE problem IS NOT NULL
