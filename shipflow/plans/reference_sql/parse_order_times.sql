-- parse_order_times: DuckDB statement of the query's result over the desk's tables.
WITH clean AS (SELECT * FROM order_lines WHERE NOT (order_id IS NULL AND order_time IS NULL AND ship_by_time IS NULL AND store IS NULL AND product_name IS NULL AND sku IS NULL AND quantity IS NULL AND recipient IS NULL AND address1 IS NULL AND address2 IS NULL AND city IS NULL AND state IS NULL AND zip IS NULL AND broker_hint IS NULL)) SELECT row_id, CASE WHEN regexp_full_match(regexp_replace(order_time, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(order_time, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(order_time, '^\s+|\s+$', '', 'g'), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(regexp_replace(order_time, '^\s+|\s+$', '', 'g'), '%Y/%m/%d %H:%M') WHEN regexp_full_match(regexp_replace(order_time, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(order_time, '^\s+|\s+$', '', 'g'), '%m/%d/%Y %H:%M') END AS order_time, CASE WHEN regexp_full_match(regexp_replace(ship_by_time, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(ship_by_time, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(ship_by_time, '^\s+|\s+$', '', 'g'), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(regexp_replace(ship_by_time, '^\s+|\s+$', '', 'g'), '%Y/%m/%d %H:%M') WHEN regexp_full_match(regexp_replace(ship_by_time, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(ship_by_time, '^\s+|\s+$', '', 'g'), '%m/%d/%Y %H:%M') END AS ship_by_time FROM clean
