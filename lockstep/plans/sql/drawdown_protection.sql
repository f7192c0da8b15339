WITH closes AS MATERIALIZED (SELECT ticker, price_date, adj_close FROM $daily_closes),
anchor AS (SELECT price_date, adj_close FROM closes WHERE ticker = 'MKT00'),
peaks AS (
    SELECT price_date AS peak_date, adj_close AS peak_close FROM anchor
    QUALIFY adj_close = max(adj_close) OVER (ORDER BY price_date)
),
drawdowns AS (
    SELECT peak_date, first(price_date ORDER BY adj_close, price_date) AS trough_date,
           min(adj_close / peak_close - 1) AS anchor_return
    FROM anchor ASOF JOIN peaks ON price_date >= peak_date
    GROUP BY peak_date
    HAVING anchor_return <= -0.05
)
SELECT peak_date, trough_date, ticker, anchor_return, at_trough / at_peak - 1 AS asset_return,
       asset_return > 0 AS protected
FROM drawdowns
JOIN closes AS high (ticker, peak_date, at_peak) USING (peak_date)
JOIN closes AS low (ticker, trough_date, at_trough) USING (ticker, trough_date)
WHERE ticker <> 'MKT00'
