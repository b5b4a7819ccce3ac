SELECT kafka_partition, kafka_offset,
    CASE
        WHEN trade_id IS NULL THEN 'malformed'
        WHEN symbol IS NULL THEN 'no_symbol'
        WHEN price IS NULL OR NOT isfinite(price) OR price <= 0 THEN 'bad_price'
        WHEN quantity IS NULL OR NOT isfinite(quantity) OR quantity < 0 THEN 'bad_quantity'
        WHEN exchange IS NULL OR trade_ts IS NULL OR ingest_ts IS NULL THEN 'missing_field'
        WHEN side IS NULL OR side NOT IN ('BUY', 'SELL') THEN 'bad_side'
        WHEN symbol <> upper(symbol) THEN 'symbol_case'
        ELSE 'valid'
    END AS verdict,
    verdict NOT IN ('malformed', 'no_symbol', 'bad_price', 'bad_quantity') AS accepted
FROM {{decoded_messages}}
