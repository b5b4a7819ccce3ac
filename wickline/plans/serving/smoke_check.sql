SELECT count(*) AS candle_count, (SELECT count(*) FROM anomalies) AS anomaly_count,
    count(*) > 0 AS passed
FROM candles
