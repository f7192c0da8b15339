WITH scored AS (
    SELECT window_days, lookback, price_date IN (SELECT price_date FROM $event_days) AS in_event, corr_zscore AS z
    FROM $stress_zscore
    WHERE z IS NOT NULL
),
rules AS (
    FROM unnest([30, 90]) a (window_days), unnest([126, 252, 504]) b (lookback),
         unnest([0.5, 1.0, 1.5, 2.0]::DOUBLE[]) c (threshold)
)
SELECT window_days, lookback, threshold, count(z) AS n_scored, count(*) FILTER (z >= threshold) AS n_stress,
       count(*) FILTER (in_event) AS n_event, count(*) FILTER (in_event AND z >= threshold) AS n_hits,
       n_hits / nullif(n_stress, 0) AS hit_precision, n_hits / nullif(n_event, 0) AS hit_recall
FROM rules LEFT JOIN scored USING (window_days, lookback)
GROUP BY window_days, lookback, threshold
