WITH spelled AS (SELECT symbol AS spelling FROM subscriptions WHERE venue = 'synthetic'),
recorded AS (
    SELECT file_name, line_no,
        'synthetic:' || (j ->> 'trade_id') AS trade_id,
        'synthetic' AS exchange,
        j ->> 'symbol' AS symbol,
        TRY_CAST(j ->> 'price' AS DOUBLE) AS price,
        TRY_CAST(j ->> 'quantity' AS DOUBLE) AS quantity,
        j ->> 'side' AS side,
        if(json_type(j, 'trade_ts') LIKE '%BIGINT', (j ->> 'trade_ts')::BIGINT, NULL) AS trade_ts
    FROM (SELECT *, TRY_CAST(line AS JSON) AS j FROM replay_lines)
)
SELECT file_name, line_no,
    row_number() OVER (PARTITION BY file_name ORDER BY trade_ts, line_no) AS row_no,
    * EXCLUDE (file_name, line_no)
FROM recorded
WHERE trade_id IS NOT NULL AND trade_ts IS NOT NULL AND side IN ('BUY', 'SELL')
    AND isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity >= 0
    AND symbol IN (SELECT normalized FROM {{normal_spellings}})
