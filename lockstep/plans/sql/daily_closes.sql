SELECT * EXCLUDE (volume) FROM $clean_prices
QUALIFY row_number() OVER (
    PARTITION BY ticker, price_date
    ORDER BY adj_close DESC, asset_name DESC NULLS LAST, asset_class DESC NULLS LAST
) = 1
