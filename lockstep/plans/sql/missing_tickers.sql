SELECT ticker, name, asset_class, count(fetch_id) AS n_quotes,
       IF(count(fetch_id) = 0, 'no_quotes', 'no_usable_quotes') AS reason
FROM assets LEFT JOIN quotes USING (ticker)
WHERE ticker NOT IN (SELECT ticker FROM $ingest_prices)
GROUP BY ticker, name, asset_class
