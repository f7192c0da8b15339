SELECT DISTINCT price_date FROM $clean_prices WHERE ticker = 'MKT00'
