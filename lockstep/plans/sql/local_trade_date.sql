SELECT date AS date_text, count(*) AS n_quotes,
       CASE WHEN regexp_matches(date_text, '^\d{4}-\d{2}-\d{2}') AND date_text NOT LIKE '0000%'
            THEN try_cast(left(date_text, 10) AS DATE) END AS date
FROM quotes
GROUP BY date_text
