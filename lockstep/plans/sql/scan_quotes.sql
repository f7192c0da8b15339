SELECT * FROM $drop_missing_close SEMI JOIN assets USING (ticker)
WHERE date BETWEEN DATE '2015-12-31' AND DATE '2025-12-31'
