SELECT ticker, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date FROM prices GROUP BY ticker
