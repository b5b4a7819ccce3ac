SELECT row_number() OVER (ORDER BY window_start) AS row_no, * EXCLUDE (updated_at)
FROM (SELECT * FROM candles WHERE symbol = 'BTC-USD' ORDER BY window_start DESC LIMIT 300)
