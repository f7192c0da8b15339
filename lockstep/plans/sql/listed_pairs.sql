SELECT DISTINCT ticker_a, ticker_b FROM $universe_pairs
