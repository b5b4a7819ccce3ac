SELECT symbol, count(*) AS candle_count, regr_slope(y, x) AS slope,
    regr_intercept(y, x) AS intercept, if(min(y) < max(y), corr(y, x) ** 2, NULL) AS r_squared
FROM (
    SELECT symbol, (buy_volume - sell_volume) / volume AS x, (close - open) / open * 100 AS y
    FROM {{sound_candles}} WHERE volume > 0
)
GROUP BY symbol
HAVING candle_count >= 20 AND min(x) < max(x)
