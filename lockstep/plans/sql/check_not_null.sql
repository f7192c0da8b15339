SELECT column_name, fetch_id, ticker, date
FROM (
    SELECT *, unnest(['date', 'ticker', 'close']) AS column_name,
           unnest([date IS NULL, ticker IS NULL, close IS NULL]) AS is_null
    FROM quotes
)
WHERE is_null
