WITH days AS (
    SELECT universe_id, price_date, -avg(log_return) AS loss
    FROM (SELECT DISTINCT universe_id, ticker FROM universe_members) JOIN $aligned_returns USING (ticker)
    GROUP BY universe_id, price_date
    HAVING count(*) >= 2
),
histories AS (
    SELECT universe_id, loss, lag(days.price_date) OVER series AS price_date,
           list(loss) OVER (series ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING) AS past
    FROM days
    WINDOW series AS (PARTITION BY universe_id ORDER BY days.price_date)
)
SELECT universe_id, window_days, regime, count(*) AS n_days, count(*) FILTER (loss > at_risk) AS n_breaches,
       n_breaches / n_days AS breach_rate, avg(at_risk) AS avg_value_at_risk,
       avg(loss) FILTER (loss > at_risk) AS avg_breach_loss
FROM (SELECT *, list_reverse_sort(past)[(len(past) + 19) // 20] AS at_risk FROM histories WHERE len(past) >= 60)
JOIN $stress_regimes USING (universe_id, price_date)
GROUP BY universe_id, window_days, regime
