WITH judged AS (
    SELECT symbol, minute, price, median(price) OVER own AS middle,
        count(*) OVER own >= 3 AND (price > middle * 1.05 OR price < middle * 0.95) AS is_spike
    FROM {{past_trades}} WINDOW own AS (PARTITION BY symbol, minute)
)
SELECT symbol, minute AS window_start, count(*) AS trade_count, max(middle) AS median_price,
    count(*) FILTER (is_spike) AS spike_count, max(price) AS high, min(price) AS low,
    max(price) FILTER (NOT is_spike) AS clean_high, min(price) FILTER (NOT is_spike) AS clean_low
FROM judged GROUP BY symbol, minute
