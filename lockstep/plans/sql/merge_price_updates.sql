SELECT ticker, date, coalesce(fed.adj_close, stored.adj_close) AS adj_close,
       coalesce(fed.volume, stored.volume) AS volume,
       CASE WHEN stored.adj_close IS NULL THEN 'inserted'
            WHEN fed.adj_close IS NULL THEN 'kept' ELSE 'updated' END AS origin
FROM $starting_closes stored FULL JOIN $feed_daily_closes fed USING (ticker, date)
