SELECT row_number() OVER (ORDER BY symbol) AS row_no, symbol FROM candles GROUP BY symbol
