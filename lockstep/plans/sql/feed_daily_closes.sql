SELECT ticker, date, adj_close, volume, message_id, count(*) OVER (PARTITION BY ticker, date) AS n_versions
FROM $usable_messages
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY sent_at DESC, message_id DESC) = 1
