SELECT fetch_id, ticker, date, volume, coalesce(try_cast(trunc(volume) AS BIGINT), 0) AS loaded
FROM quotes
WHERE volume IS DISTINCT FROM loaded
