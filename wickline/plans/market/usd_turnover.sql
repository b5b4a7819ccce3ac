WITH trades AS (
    SELECT *, split_part(symbol, '-', 1) AS base_asset, split_part(symbol, '-', 2) AS quote_asset
    FROM {{past_trades}} WHERE regexp_full_match(symbol, '[^-]+-[^-]+')
),
rates AS (
    SELECT base_asset AS asset, event_time AS quoted_at, arg_max(price, trade_id) AS quoted
    FROM trades WHERE quote_asset = 'USD' GROUP BY ALL
),
priced AS (
    SELECT *, CASE
        WHEN quote_asset = 'USD' THEN 1 WHEN event_time <= quoted_at + INTERVAL 1 HOUR THEN quoted
    END AS rate
    FROM trades ASOF LEFT JOIN rates ON quote_asset = asset AND event_time >= quoted_at
)
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS trade_date, base_asset, count(*) AS trade_count,
    count(rate) AS priced_count, coalesce(sum(notional * rate), 0) AS usd_value
FROM priced
GROUP BY ALL
