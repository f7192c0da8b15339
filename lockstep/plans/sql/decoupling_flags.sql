SELECT *, (decoupling_zscore <= -1.5) IS TRUE AS decoupling_flag, (decoupling_zscore >= 1.5) IS TRUE AS contagion_flag
FROM $rank_decouplers
