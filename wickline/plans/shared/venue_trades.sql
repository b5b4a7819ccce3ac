WITH entries AS (
    SELECT *, unnest(entries) AS e, generate_subscripts(entries, 1) AS entry_no
    FROM {{venue_entry_lists}}
),
spelled AS (
    SELECT *, e ->> 'trade_id' AS id, e ->> 'product_id' AS spelling,
        e ->> 'price' AS price_text, e ->> 'size' AS quantity_text,
        if(coalesce(lower(e ->> 'side'), 'buy') = 'buy', 'SELL', 'BUY') AS side,
        epoch_us(TRY_CAST(e ->> 'time' AS TIMESTAMPTZ)) // 1000 AS trade_ts
    FROM entries WHERE venue = 'coinbase'
    UNION ALL
    SELECT *, e ->> 'a', e ->> 's', e ->> 'p', e ->> 'q',
        if(json_extract(e, 'm')::VARCHAR = 'true', 'SELL', 'BUY'),
        if(json_type(e, 'T') LIKE '%BIGINT', (e ->> 'T')::BIGINT, NULL)
    FROM entries WHERE venue = 'binance'
    UNION ALL
    SELECT *, e ->> 'trade_id', e ->> 'symbol', e ->> 'price', e ->> 'qty',
        if(lower(e ->> 'side') = 'buy', 'BUY', 'SELL'),
        epoch_us(TRY_CAST(e ->> 'timestamp' AS TIMESTAMPTZ)) // 1000
    FROM entries WHERE venue = 'kraken'
)
SELECT message_id, entry_no, venue || ':' || id AS trade_id, venue AS exchange,
    normalized AS symbol,
    TRY_CAST(price_text AS DOUBLE) AS price,
    TRY_CAST(quantity_text AS DOUBLE) AS quantity,
    side, trade_ts,
    (epoch_us(received_at) - if(epoch_us(received_at) < 0, 999, 0)) // 1000 AS ingest_ts
FROM {{normal_spellings}}
WHERE id IS NOT NULL AND spelling IS NOT NULL AND trade_ts IS NOT NULL
    AND isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity >= 0
