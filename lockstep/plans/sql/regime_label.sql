SELECT *, CASE WHEN corr_zscore >= 1 THEN 'STRESS' WHEN corr_zscore <= -1 THEN 'CALM'
               WHEN corr_zscore IS NOT NULL THEN 'NORMAL' ELSE 'WARMUP' END AS regime
FROM $stress_zscore
