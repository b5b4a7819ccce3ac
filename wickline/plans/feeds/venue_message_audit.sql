SELECT venue, count(*) AS messages,
    count(*) FILTER (NOT readable) AS unreadable,
    count(*) FILTER (readable AND size = 0) AS without_trades,
    count(*) FILTER (size > 0) AS with_trades,
    sum(size)::BIGINT AS entries,
    max(size) AS most_entries
FROM (SELECT venue, readable, len(entries) AS size FROM {{venue_entry_lists}})
GROUP BY venue
