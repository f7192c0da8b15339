WITH usable AS MATERIALIZED (
    SELECT DISTINCT * FROM quote_feed
    WHERE ticker IS NOT NULL AND bar_at IS NOT NULL AND isfinite(close) AND close > 0
      AND tz IN (SELECT name FROM pg_timezone_names() WHERE name NOT LIKE 'SystemV/%')
      -- DuckDB knows more three-letter names than these, which are the IANA ones.
      AND (length(tz) <> 3 OR tz IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT',
                                     'UTC', 'WET'))
)
SELECT ticker, timezone(tz, timezone('UTC', bar_at))::DATE AS date, close AS adj_close,
       coalesce(try_cast(trunc(volume) AS BIGINT), 0) AS volume, message_id, sent_at
FROM usable
