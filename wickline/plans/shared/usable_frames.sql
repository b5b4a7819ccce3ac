SELECT kind, received_at, frame_id,
    j ->> 'symbol' AS symbol,
    TRY_CAST(j ->> 'window_start' AS TIMESTAMPTZ) AS window_start,
    TRY_CAST(j ->> 'window_end' AS TIMESTAMPTZ) AS window_end,
    unnest(from_json(j, '{
        "open": "DOUBLE", "high": "DOUBLE", "low": "DOUBLE", "close": "DOUBLE",
        "volume": "DOUBLE", "buy_volume": "DOUBLE", "sell_volume": "DOUBLE", "vwap": "DOUBLE",
        "trade_count": "BIGINT", "metric": "VARCHAR",
        "value": "DOUBLE", "mean": "DOUBLE", "stddev": "DOUBLE", "zscore": "DOUBLE"
    }'))
FROM (SELECT *, TRY_CAST(payload AS JSON) AS j FROM feed_frames)
WHERE symbol IS NOT NULL AND window_start IS NOT NULL
