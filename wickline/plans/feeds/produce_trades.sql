SELECT symbol AS msg_key, * EXCLUDE (message_id, entry_no) FROM {{venue_trades}}
