WITH moves AS MATERIALIZED $aligned_returns,
framed AS (
    SELECT ticker, price_date,
           min(own) OVER frame < max(own) OVER frame AS own_varies,
           min(market) OVER frame < max(market) OVER frame AS market_varies,
           corr(own, market) OVER frame AS pearson, regr_slope(own, market) OVER frame AS slope
    FROM (SELECT ticker, price_date, log_return AS own FROM moves WHERE ticker <> 'MKT00')
    JOIN (SELECT price_date, log_return AS market FROM moves WHERE ticker = 'MKT00') USING (price_date)
    WINDOW frame AS (PARTITION BY ticker ORDER BY price_date ROWS 89 PRECEDING)
    QUALIFY count(*) OVER frame = 90
)
SELECT ticker, price_date, IF(own_varies AND market_varies, pearson, NULL) AS correlation,
       IF(market_varies, IF(own_varies, slope, 0), NULL) AS beta
FROM framed
