SELECT * FROM $ingest_prices
