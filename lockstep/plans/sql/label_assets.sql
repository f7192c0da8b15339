SELECT *, ticker || ' — ' || coalesce(name, ticker) AS label
FROM (SELECT DISTINCT ticker FROM prices) LEFT JOIN assets USING (ticker)
