WITH sources AS (
    SELECT trade_id, symbol, price, quantity, side, trade_ts, kafka_partition, kafka_offset,
        false AS is_live
    FROM raw_trades WHERE isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity >= 0
    UNION ALL
    SELECT trade_id, symbol, price, quantity, side, trade_ts, kafka_partition, kafka_offset, true
    FROM {{live_trades}}
),
trades AS (
    SELECT *, make_timestamp(trade_ts * 1000) AT TIME ZONE 'UTC' AS event_time,
        time_bucket(INTERVAL 1 MINUTE, event_time) AS minute
    FROM sources WHERE trade_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trade_id ORDER BY is_live, kafka_partition, kafka_offset
    ) = 1
)
SELECT * FROM {{minute_candles}} JOIN (
    SELECT symbol, minute AS window_start, count(*) FILTER (is_live) AS live_count
    FROM trades GROUP BY ALL
) USING (symbol, window_start)
