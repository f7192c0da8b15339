-- Growing the later weights instead of shrinking the earlier ones gives the same ratio.
SELECT price_date, ticker_a, ticker_b,
       sum(weight * return_a * return_b) OVER past / nullif(
           sqrt(sum(weight * return_a ** 2) OVER past) * sqrt(sum(weight * return_b ** 2) OVER past), 0
       ) AS correlation
FROM (
    SELECT *, 0.94::DOUBLE ** -row_number() OVER (PARTITION BY ticker_a, ticker_b ORDER BY price_date) AS weight
    FROM $pair_returns
)
WINDOW past AS (PARTITION BY ticker_a, ticker_b ORDER BY price_date)
QUALIFY count(*) OVER past >= 30
