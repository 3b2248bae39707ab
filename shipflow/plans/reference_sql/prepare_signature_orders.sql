-- prepare_signature_orders: DuckDB statement of the query's result over the desk's tables.
WITH clean AS (SELECT * FROM order_lines WHERE NOT (order_id IS NULL AND order_time IS NULL AND ship_by_time IS NULL AND store IS NULL AND product_name IS NULL AND sku IS NULL AND quantity IS NULL AND recipient IS NULL AND address1 IS NULL AND address2 IS NULL AND city IS NULL AND state IS NULL AND zip IS NULL AND broker_hint IS NULL)),
zips AS (SELECT substr(zipcode, 1, 5) AS zip5, bool_or(list_name = 'remote') AS on_remote, bool_or(list_name = 'das') AS on_das FROM surcharge_zips GROUP BY 1),
sg AS (SELECT c.row_id, c.batch_date, c.merchant, c.order_id, c.sku, CASE WHEN regexp_full_match(regexp_replace(c.quantity, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(regexp_replace(c.quantity, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)', 1) AS INTEGER) END AS quantity, CASE WHEN regexp_full_match(regexp_replace(c.order_time, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(c.order_time, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(c.order_time, '^\s+|\s+$', '', 'g'), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(regexp_replace(c.order_time, '^\s+|\s+$', '', 'g'), '%Y/%m/%d %H:%M') WHEN regexp_full_match(regexp_replace(c.order_time, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(c.order_time, '^\s+|\s+$', '', 'g'), '%m/%d/%Y %H:%M') END AS order_time,
    CASE WHEN c.sku IN ('MY-FYY-01', 'MY-FYY-03-PDD') THEN 'signature' WHEN z.zip5 IS NOT NULL THEN 'postal' ELSE 'default' END AS lane
  FROM clean c LEFT JOIN zips z ON substr(c.zip, 1, 5) = z.zip5)
SELECT row_id, batch_date, merchant, order_id, sku, lane, CAST(NULL AS VARCHAR) AS broker, CASE lane WHEN 'default' THEN 'UPS' ELSE 'USPS' END AS carrier,
  CAST(row_number() OVER (PARTITION BY batch_date, merchant ORDER BY CASE lane WHEN 'signature' THEN 1 WHEN 'postal' THEN 2 ELSE 3 END, quantity NULLS LAST, sku NULLS LAST, order_time NULLS LAST, row_id) AS INTEGER) AS pick_seq
FROM sg
