SELECT DISTINCT universe_id, one.ticker AS ticker_a, other.ticker AS ticker_b
FROM universe_members one JOIN universe_members other USING (universe_id)
WHERE one.ticker < other.ticker
