SELECT universe_id, window_days, price_date, published.regime AS old_regime, refreshed.regime AS new_regime,
       published.corr_zscore AS old_zscore, refreshed.corr_zscore AS new_zscore
FROM $stress_regimes published JOIN $full_refresh_restart refreshed USING (universe_id, window_days, price_date)
WHERE published.regime <> refreshed.regime
