WITH moves AS MATERIALIZED (
    SELECT ticker, session, log_return FROM $aligned_returns JOIN $sessions USING (price_date)
)
SELECT ticker_a, ticker_b, lag_days, count(*) AS n_obs,
       IF(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM (SELECT *, unnest(range(-5, 6))::INT AS lag_days FROM $listed_pairs)
JOIN moves AS one (ticker_a, session, x) USING (ticker_a)
JOIN moves AS other (ticker, session, y) ON other.ticker = ticker_b AND other.session = one.session + lag_days
GROUP BY ALL
HAVING n_obs >= 30
