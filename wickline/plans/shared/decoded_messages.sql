-- Topic messages with their wire fields; a number of the wrong JSON type is null.
SELECT * EXCLUDE (j),
    j ->> 'trade_id' AS trade_id,
    j ->> 'exchange' AS exchange,
    j ->> 'symbol' AS symbol,
    if(json_type(j, 'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
        (j ->> 'price')::DOUBLE, NULL) AS price,
    if(json_type(j, 'quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
        (j ->> 'quantity')::DOUBLE, NULL) AS quantity,
    j ->> 'side' AS side,
    if(json_type(j, 'trade_ts') LIKE '%BIGINT', (j ->> 'trade_ts')::BIGINT, NULL) AS trade_ts,
    if(json_type(j, 'ingest_ts') LIKE '%BIGINT', (j ->> 'ingest_ts')::BIGINT, NULL) AS ingest_ts
FROM (
    SELECT *, TRY_CAST(regexp_extract(try(decode(msg_value)), '(?s)^\s*\{.*\}') AS JSON) AS j
    FROM trade_topic
)
