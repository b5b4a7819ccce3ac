WITH trades AS {{past_trades}}
SELECT min_trades, threshold, count(zscore) AS scored_windows,
    count(*) FILTER (zscore >= threshold) AS flagged_windows,
    count(DISTINCT symbol) FILTER (zscore >= threshold) AS flagged_symbols
FROM (FROM unnest([10, 20, 50]) AS a(min_trades), unnest([2, 3, 4, 5, 6]) AS b(threshold))
    LEFT JOIN {{scored_windows}} ON trade_count >= min_trades
GROUP BY min_trades, threshold
