SELECT ticker, date, count(*) AS n_rows, count(DISTINCT adj_close) AS n_closes
FROM prices
GROUP BY ALL
HAVING n_rows > 1
