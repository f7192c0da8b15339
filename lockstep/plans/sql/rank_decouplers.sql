SELECT *, rank() OVER daily AS decoupling_rank
FROM $decoupling_scores
WINDOW daily AS (
    PARTITION BY universe_id, window_days, price_date ORDER BY round(asinh(decoupling_zscore), 9) NULLS LAST
)
