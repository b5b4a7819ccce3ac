WITH frames AS (
    SELECT kind, frame_id, TRY_CAST(payload AS JSON) AS j,
        coalesce(nullif(j ->> 'updated_at', ''), j ->> 'detected_at') AS stamp,
        (epoch_us(received_at) - epoch_us(TRY_CAST(stamp AS TIMESTAMPTZ))) / 1000 AS latency
    FROM feed_frames
),
measured AS (
    SELECT kind, count(frame_id) AS frames, count(latency) AS samples,
        list_sort(list(latency) FILTER (latency IS NOT NULL)) AS latencies
    FROM (VALUES ('candle'), ('anomaly')) AS kinds(kind) LEFT JOIN frames USING (kind)
    GROUP BY kind
)
SELECT * FROM {{nearest_rank_percentiles}}
