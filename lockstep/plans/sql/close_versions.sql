WITH claims AS (
    SELECT ticker, date, adj_close, NULL::BIGINT AS message_id, NULL::TIMESTAMP AS valid_from FROM $starting_closes
    UNION ALL
    SELECT ticker, date, arg_max(adj_close, message_id), max(message_id), sent_at FROM $usable_messages GROUP BY ALL
),
changes AS (
    SELECT * FROM claims
    QUALIFY adj_close IS DISTINCT FROM lag(adj_close) OVER (PARTITION BY ticker, date ORDER BY valid_from NULLS FIRST)
)
SELECT ticker, date, row_number() OVER history::INT AS version, adj_close, message_id, valid_from,
       lead(valid_from) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY ticker, date ORDER BY valid_from NULLS FIRST)
