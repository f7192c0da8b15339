SELECT ticker, count(*) - count(was) AS n_added, count(*) - count(now) AS n_removed,
       count(*) FILTER (was = now) AS n_same, count(*) FILTER (was <> now) AS n_restated,
       min(date) FILTER (was <> now) AS first_restated, max(date) FILTER (was <> now) AS last_restated,
       median(now / was) FILTER (was <> now) AS median_ratio
FROM (SELECT ticker, price_date AS date, adj_close AS was FROM $daily_closes)
FULL JOIN (SELECT ticker, date, adj_close AS now FROM $ingest_prices WHERE isfinite(adj_close) AND adj_close > 0)
USING (ticker, date)
GROUP BY ticker
