WITH returns AS (
    SELECT now.symbol, now.window_start, ln(now.close / before.close) AS change
    FROM {{positive_closes}} AS now JOIN {{positive_closes}} AS before
        ON before.symbol = now.symbol AND before.window_start + INTERVAL 1 MINUTE = now.window_start
),
pairs AS (
    SELECT own.symbol, led.symbol AS lead_symbol, count(*) AS pair_count,
        min(own.change) < max(own.change) AND min(led.change) < max(led.change) AS both_vary,
        corr(own.change, led.change) AS correlation, regr_slope(own.change, led.change) AS beta
    FROM returns AS own JOIN returns AS led USING (window_start)
    WHERE led.symbol IN ('BTC-USD', 'ETH-USD', 'SOL-USD') AND led.symbol != own.symbol
    GROUP BY own.symbol, led.symbol
)
SELECT symbol, lead_symbol, pair_count,
    if(both_vary, correlation, NULL) AS correlation, if(both_vary, beta, NULL) AS beta
FROM pairs
