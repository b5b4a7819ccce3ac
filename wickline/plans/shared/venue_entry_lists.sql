-- Landed messages with their trade entries as a list of JSON values.
SELECT message_id, venue, received_at, coalesce(json_type(j) = 'OBJECT', false) AS readable,
    coalesce(CASE
        WHEN venue = 'coinbase' AND (j ->> 'channel') = 'market_trades'
            THEN json_extract(j, '$.events[*].trades[*]')
        WHEN venue = 'kraken' AND (j ->> 'channel') = 'trade' THEN json_extract(j, '$.data[*]')
        WHEN venue = 'binance' AND (unwrapped ->> 'e') = 'aggTrade' THEN [unwrapped]
    END, []) AS entries
FROM (
    SELECT *, TRY_CAST(raw AS JSON) AS j,
        if(json_type(j, 'data') = 'OBJECT', json_extract(j, 'data'), j) AS unwrapped
    FROM venue_messages
)
