WITH spelled AS (SELECT symbol AS spelling, count(*) AS row_count FROM raw_trades GROUP BY symbol)
SELECT spelling AS symbol, normalized,
    lower(replace(normalized, '-', '')) || '@aggTrade' AS binance_stream,
    replace(normalized, '-', '/') AS kraken_symbol,
    row_count
FROM {{normal_spellings}}
