-- Accepted order lines (acc), which many statements start from.
clean AS (SELECT * FROM order_lines WHERE NOT (order_id IS NULL AND order_time IS NULL AND ship_by_time IS NULL AND store IS NULL AND product_name IS NULL AND sku IS NULL AND quantity IS NULL AND recipient IS NULL AND address1 IS NULL AND address2 IS NULL AND city IS NULL AND state IS NULL AND zip IS NULL AND broker_hint IS NULL)),
hint AS (SELECT batch_date, bool_or(coalesce(list_contains(header, '承运中介'), false)) AS has_broker_hint FROM sheet_files GROUP BY batch_date),
acc AS (
  SELECT c.row_id, c.sheet_id, c.batch_date, c.merchant, c.order_id,
         CASE WHEN regexp_full_match(regexp_replace(c.order_time, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(c.order_time, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(c.order_time, '^\s+|\s+$', '', 'g'), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(regexp_replace(c.order_time, '^\s+|\s+$', '', 'g'), '%Y/%m/%d %H:%M') WHEN regexp_full_match(regexp_replace(c.order_time, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(c.order_time, '^\s+|\s+$', '', 'g'), '%m/%d/%Y %H:%M') END AS order_time, CASE WHEN regexp_full_match(regexp_replace(c.ship_by_time, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(c.ship_by_time, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(c.ship_by_time, '^\s+|\s+$', '', 'g'), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(regexp_replace(c.ship_by_time, '^\s+|\s+$', '', 'g'), '%Y/%m/%d %H:%M') WHEN regexp_full_match(regexp_replace(c.ship_by_time, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(c.ship_by_time, '^\s+|\s+$', '', 'g'), '%m/%d/%Y %H:%M') END AS ship_by_time,
         c.store, c.product_name, CASE c.sku WHEN 'JHH-OG06白' THEN 'JHH-OG06 White' WHEN 'JHH-OG06灰' THEN 'JHH-OG06 Grey' ELSE c.sku END AS sku, c.q AS quantity,
         c.recipient, c.address1, c.address2, c.city, c.state, c.zip, c.broker_hint,
         coalesce(h.has_broker_hint, false) AS has_broker_hint
  FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)', 1) AS INTEGER) END AS q FROM clean) c LEFT JOIN hint h ON c.batch_date = h.batch_date
  WHERE c.q IS NOT NULL)
