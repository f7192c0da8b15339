SELECT ticker, * EXCLUDE (ticker) FROM $scan_quotes JOIN assets USING (ticker)
