SELECT CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}') AND date NOT LIKE '0000%'
            THEN try_cast(left(date, 10) AS DATE) END AS date,
       ticker,
       close AS adj_close,
       coalesce(try_cast(trunc(volume) AS BIGINT), 0) AS volume,
       fetched_at
FROM quotes
