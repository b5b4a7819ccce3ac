SELECT span_minutes, symbol, time_bucket(to_minutes(span_minutes), window_start) AS period_start,
    arg_min(open, window_start) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, window_start) AS close,
    sum(volume) AS volume, sum(buy_volume) AS buy_volume, sum(sell_volume) AS sell_volume,
    if(sum(volume) > 0, sum(vwap * volume) / sum(volume), arg_max(close, window_start)) AS vwap,
    sum(trade_count)::BIGINT AS trade_count,
    count(*) AS candle_count
FROM {{sound_candles}}, unnest([5, 60, 1440]) AS spans(span_minutes)
GROUP BY span_minutes, symbol, period_start
