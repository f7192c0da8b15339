SELECT ticker, lower(trim(asset_class, ' ')) AS known_class FROM assets
WHERE known_class IN ('equity', 'bond', 'commodity', 'crypto', 'fx')
