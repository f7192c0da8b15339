WITH split AS (SELECT *, string_split_regex(body, '\r?\n') AS lines FROM quote_files),
numbered AS (
    SELECT file_id, ticker, landed_at, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_number
    FROM split
),
typed AS (
    SELECT *, string_split(line, ',') AS fields, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS number,
           CASE WHEN regexp_matches(line, '^\d{4}-\d{2}-\d{2}') AND line NOT LIKE '0000%'
                THEN try_cast(left(line, 10) AS DATE) END AS date,
           CASE WHEN regexp_full_match(fields[5], number) THEN try_cast(fields[5] AS DOUBLE) END AS adj_close,
           CASE WHEN regexp_full_match(fields[6], number) THEN try_cast(fields[6] AS DOUBLE) END AS units
    FROM numbered
    WHERE line <> '' AND NOT starts_with(line, 'Date,')
)
SELECT file_id, ticker, landed_at, line_number, line, date, adj_close,
       coalesce(try_cast(trunc(units) AS BIGINT), 0) AS volume,
       CASE WHEN len(fields) <> 6 THEN 'field_count'
            WHEN date IS NULL THEN 'bad_date'
            WHEN adj_close IS NULL THEN 'bad_close' END AS reason
FROM typed
