-- Each row of a relation called trades, once for each of its five sliding windows.
SELECT trades.*, minute - to_minutes(back) AS window_start
FROM trades, range(5) AS steps(back)
