-- flat_handling_fee: DuckDB statement of the query's result over the desk's tables.
WITH clean AS (SELECT * FROM order_lines WHERE NOT (order_id IS NULL AND order_time IS NULL AND ship_by_time IS NULL AND store IS NULL AND product_name IS NULL AND sku IS NULL AND quantity IS NULL AND recipient IS NULL AND address1 IS NULL AND address2 IS NULL AND city IS NULL AND state IS NULL AND zip IS NULL AND broker_hint IS NULL)),
hint AS (SELECT batch_date, bool_or(coalesce(list_contains(header, '承运中介'), false)) AS has_broker_hint FROM sheet_files GROUP BY batch_date),
acc AS (
  SELECT c.row_id, c.sheet_id, c.batch_date, c.merchant, c.order_id,
         CASE WHEN regexp_full_match(regexp_replace(c.order_time, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(c.order_time, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(c.order_time, '^\s+|\s+$', '', 'g'), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(regexp_replace(c.order_time, '^\s+|\s+$', '', 'g'), '%Y/%m/%d %H:%M') WHEN regexp_full_match(regexp_replace(c.order_time, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(c.order_time, '^\s+|\s+$', '', 'g'), '%m/%d/%Y %H:%M') END AS order_time, CASE WHEN regexp_full_match(regexp_replace(c.ship_by_time, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(c.ship_by_time, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(c.ship_by_time, '^\s+|\s+$', '', 'g'), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(regexp_replace(c.ship_by_time, '^\s+|\s+$', '', 'g'), '%Y/%m/%d %H:%M') WHEN regexp_full_match(regexp_replace(c.ship_by_time, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(c.ship_by_time, '^\s+|\s+$', '', 'g'), '%m/%d/%Y %H:%M') END AS ship_by_time,
         c.store, c.product_name, CASE c.sku WHEN 'JHH-OG06白' THEN 'JHH-OG06 White' WHEN 'JHH-OG06灰' THEN 'JHH-OG06 Grey' ELSE c.sku END AS sku, c.q AS quantity,
         c.recipient, c.address1, c.address2, c.city, c.state, c.zip, c.broker_hint,
         coalesce(h.has_broker_hint, false) AS has_broker_hint
  FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)', 1) AS INTEGER) END AS q FROM clean) c LEFT JOIN hint h ON c.batch_date = h.batch_date
  WHERE c.q IS NOT NULL),
zips AS (SELECT substr(zipcode, 1, 5) AS zip5, bool_or(list_name = 'remote') AS on_remote, bool_or(list_name = 'das') AS on_das FROM surcharge_zips GROUP BY 1),
surch AS (SELECT a.*, substr(a.zip, 1, 5) AS zip5, coalesce(z.on_remote, false) AS on_remote,
         coalesce(z.on_das, false) AS on_das, z.zip5 IS NOT NULL AS surcharge
  FROM acc a LEFT JOIN zips z ON substr(a.zip, 1, 5) = z.zip5),
mh AS (SELECT batch_date, merchant, bool_or(coalesce(list_contains(header, '承运中介'), false)) AS mhint FROM sheet_files GROUP BY ALL),
sr AS (SELECT s.*, CASE WHEN coalesce(s.merchant = 'Crafty' AND ((state IN ('FL', 'AK', 'PR', 'HI') AND sku IN ('XMYQSB', 'QSB-01', 'YS-10', 'YS-06')) OR sku IN ('HE-M001', 'JHH-OG06白', 'JHH-OG06灰')), false) OR coalesce(mh.mhint AND s.merchant = 'Crafty' AND s.broker_hint = '水', false) THEN 'water'
    WHEN surcharge OR coalesce(sku IN ('MY-FYY-01', 'MY-FYY-03', 'MY-FYY-03-PDD'), false) THEN 'postal' ELSE 'default' END AS lane
  FROM surch s LEFT JOIN mh ON s.batch_date = mh.batch_date AND s.merchant = mh.merchant),
sr2 AS (SELECT *, CASE lane WHEN 'water' THEN '水' ELSE 'pirateship' END AS broker,
    CASE lane WHEN 'default' THEN 'ups' ELSE 'USPS' END AS carrier,
    CASE lane WHEN 'water' THEN 1 WHEN 'postal' THEN 2 ELSE 3 END AS lane_order FROM sr),
sw AS (SELECT r.*, CASE WHEN r.sku IS NULL THEN NULL WHEN r.quantity >= 2 THEN r.sku || ' x' || CAST(r.quantity AS VARCHAR) ELSE r.sku END AS item_label FROM sr2 r),
sidx AS (SELECT DISTINCT batch_date, merchant,
    strftime(batch_date, '%Y_%m_%d') || '_' || merchant || '_' || item_label || '_' || carrier || ' - Tracking Numbers.xlsx' AS reply_name
  FROM sw WHERE lane <> 'water' AND item_label IS NOT NULL),
srep AS (SELECT t.batch_date, s.merchant, t.order_id, t.tracking_number, t.cost FROM label_tracking t JOIN sidx s ON t.batch_date = s.batch_date AND t.file_name = s.reply_name
  UNION ALL SELECT w.batch_date, m.merchant, w.order_id, w.tracking_number, CAST(3.80 AS DECIMAL(12,2)) FROM water_tracking w
    JOIN (SELECT DISTINCT batch_date, merchant FROM clean) m ON w.batch_date = m.batch_date),
sj AS (SELECT c.row_id, c.batch_date, c.merchant, c.sku, c.order_id, c.recipient, c.address1, c.address2, c.city, c.state, c.zip,
    r.tracking_number, r.cost FROM clean c LEFT JOIN srep r ON c.batch_date = r.batch_date AND c.merchant = r.merchant AND regexp_replace(regexp_replace(c.order_id, '^\s+|\s+$', '', 'g'), '^([0-9]+)\.0$', '\1') = regexp_replace(regexp_replace(r.order_id, '^\s+|\s+$', '', 'g'), '^([0-9]+)\.0$', '\1')) SELECT row_id, merchant, sku, tracking_number, cost AS label_cost, CAST(cost + CASE WHEN merchant = 'DCZ' AND sku IN ('MY-FYY-01', 'MY-FYY-03', 'MY-FYY-03-PDD') THEN 0.50 ELSE 0 END AS DECIMAL(12,2)) AS cost FROM sj
