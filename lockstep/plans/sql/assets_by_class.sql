SELECT universe_id,
       row_number() OVER (PARTITION BY universe_id ORDER BY min((display_order, ticker)))::INT AS class_order,
       class_label, count(*) AS n_assets,
       string_agg(ticker, ', ' ORDER BY display_order, ticker) AS tickers,
       string_agg(coalesce(name, ticker), '; ' ORDER BY display_order, ticker) AS names
FROM $asset_universe
GROUP BY universe_id, class_label
