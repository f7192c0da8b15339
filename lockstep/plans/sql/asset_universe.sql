SELECT universe_id, display_order, ticker, name, asset_class, class_label,
       ticker || ' — ' || coalesce(name, ticker) AS label
FROM universe_members LEFT JOIN assets USING (ticker)
QUALIFY row_number() OVER (PARTITION BY universe_id, ticker ORDER BY display_order, class_label NULLS LAST) = 1
