WITH centred AS (
    SELECT ticker, price_date, log_return, median(log_return) OVER (PARTITION BY ticker) AS median_return
    FROM $aligned_returns
)
SELECT *, median(abs(log_return - median_return)) OVER (PARTITION BY ticker) AS mad,
       (log_return - median_return) / mad AS score
FROM centred
QUALIFY mad > 0 AND abs(log_return - median_return) > 10 * mad
