SELECT * EXCLUDE (trade_count) FROM {{scored_windows}} WHERE trade_count >= 20 AND zscore >= 3
