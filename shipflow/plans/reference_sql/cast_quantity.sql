-- cast_quantity: DuckDB statement of the query's result over the desk's tables.
WITH clean AS (SELECT * FROM order_lines WHERE NOT (order_id IS NULL AND order_time IS NULL AND ship_by_time IS NULL AND store IS NULL AND product_name IS NULL AND sku IS NULL AND quantity IS NULL AND recipient IS NULL AND address1 IS NULL AND address2 IS NULL AND city IS NULL AND state IS NULL AND zip IS NULL AND broker_hint IS NULL)) SELECT row_id, quantity AS quantity_text, CASE WHEN regexp_full_match(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)', 1) AS INTEGER) END AS quantity FROM clean
