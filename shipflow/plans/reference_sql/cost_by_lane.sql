-- cost_by_lane: DuckDB statement of the query's result over the desk's tables.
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
routed AS (SELECT *,
    CASE WHEN (CASE WHEN has_broker_hint THEN coalesce(merchant = 'Crafty' AND broker_hint = '水', false) ELSE coalesce(merchant = 'Crafty' AND ((state IN ('FL', 'AK', 'PR', 'HI') AND sku IN ('XMYQSB', 'QSB-01', 'YS-10', 'YS-06')) OR sku IN ('HE-M001', 'JHH-OG06白', 'JHH-OG06灰')), false) END) THEN 'water'
         WHEN coalesce(sku IN ('MY-FYY-01', 'MY-FYY-03', 'MY-FYY-03-PDD') AND state IN ('AK', 'PR', 'HI'), false) THEN 'priority'
         WHEN surcharge OR coalesce(sku IN ('MY-FYY-01', 'MY-FYY-03', 'MY-FYY-03-PDD'), false) THEN 'postal'
         ELSE 'default' END AS lane
  FROM surch),
routed2 AS (SELECT *, CASE lane WHEN 'water' THEN '水' ELSE 'pirateship' END AS broker, 'USPS' AS carrier,
    CASE lane WHEN 'water' THEN 1 WHEN 'priority' THEN 2 WHEN 'postal' THEN 3 ELSE 4 END AS lane_order FROM routed),
weighed AS (SELECT r.*, k.weight, k.length, k.width, k.height, k.weight * r.quantity AS shipment_weight,
    CASE WHEN r.sku IS NULL THEN NULL WHEN r.quantity >= 2 THEN r.sku || ' x' || CAST(r.quantity AS VARCHAR) ELSE r.sku END AS item_label
  FROM routed2 r LEFT JOIN sku_catalog k ON r.sku = k.sku),
lm AS (SELECT row_id, batch_date, '' AS email, recipient AS name, address1 AS address, address2 AS address_line_2,
    city, state, zip AS zipcode, CASE WHEN state IN ('QC', 'ON', 'NS', 'NB', 'MB', 'BC', 'PE', 'SK', 'AB', 'NL', 'NT', 'YT', 'NU') THEN 'CA' ELSE 'US' END AS country, order_id,
    upper(CASE WHEN upper(store) IN ('DA CHENG ZI', 'DACHENGZI') THEN 'DCZ' WHEN store = 'MTEHFYAF' THEN 'MTEH' WHEN store = '海恩诺' THEN 'HENN' WHEN store = '独立站' THEN 'DLZ' ELSE store END) || ' ' || item_label AS rubberstamp1, item_label AS order_items, shipment_weight AS pounds,
    CASE WHEN quantity >= 2 THEN NULL ELSE length END AS length, CASE WHEN quantity >= 2 THEN NULL ELSE width END AS width,
    CASE WHEN quantity >= 2 THEN NULL ELSE height END AS height, carrier AS shipping, merchant AS merchant_name
  FROM weighed WHERE lane <> 'water' AND item_label IS NOT NULL),
idx AS (SELECT DISTINCT batch_date, order_items AS item_label, shipping AS carrier, country,
    strftime(batch_date, '%Y_%m_%d') || '_' || order_items || '_' || shipping || '_' || country || '.xlsx' AS upload_name,
    strftime(batch_date, '%Y_%m_%d') || '_' || order_items || '_' || shipping || '_' || country || ' - Tracking Numbers.xlsx' AS reply_name
  FROM lm),
lab AS (SELECT t.batch_date, t.file_name, t.order_id, t.tracking_number, t.cost, t.recipient, t.rubber_stamp_1,
    t.address_line_1, t.address_line_2, t.city, t.state, t.zipcode, 'pirateship' AS broker
  FROM label_tracking t WHERE EXISTS (SELECT 1 FROM idx i WHERE i.batch_date = t.batch_date AND i.reply_name = t.file_name)),
wat AS (SELECT batch_date, file_name, order_id, tracking_number, CAST(CASE WHEN item_label IN ('YX2425', 'YS-06 x6') THEN 4.80 WHEN coalesce(contains(item_label, 'HL-01'), false) THEN 1.50 WHEN item_label = 'HE-M001' THEN 1.50 ELSE 3.00 END AS DECIMAL(12,2)) AS cost, '' AS recipient, item_label AS rubber_stamp_1,
    '' AS address_line_1, '' AS address_line_2, '' AS city, '' AS state, '' AS zipcode, '水' AS broker FROM water_tracking),
rep AS (SELECT * FROM lab UNION ALL SELECT * FROM wat),
j AS (SELECT a.row_id, a.batch_date, a.merchant, a.order_id, a.sku, a.quantity, r.tracking_number, r.cost,
    r.broker AS trk_broker, r.rubber_stamp_1 AS trk_rubber_stamp_1, r.file_name AS trk_file_name
  FROM acc a LEFT JOIN rep r ON a.batch_date = r.batch_date AND regexp_replace(regexp_replace(a.order_id, '^\s+|\s+$', '', 'g'), '^([0-9]+)\.0$', '\1') = regexp_replace(regexp_replace(r.order_id, '^\s+|\s+$', '', 'g'), '^([0-9]+)\.0$', '\1')),
rec AS (SELECT row_id, batch_date, merchant, order_id, sku, quantity, tracking_number, CAST(cost + CASE WHEN merchant = 'DCZ' AND coalesce(contains(sku, 'MY-FYY'), false) THEN 0.50 * quantity ELSE 0 END + CASE WHEN merchant = 'DCZ' AND coalesce(contains(sku, 'QYJ'), false) THEN 0.50 * quantity ELSE 0 END AS DECIMAL(12,2)) AS cost, trk_broker, trk_rubber_stamp_1, trk_file_name FROM j) SELECT r.lane, r.carrier, count(x.cost) AS priced_rows, CAST(sum(x.cost) AS DECIMAL(22,2)) AS cost,
  CASE WHEN count(x.cost) > 0 THEN CAST(sum(x.cost) AS DOUBLE) / count(x.cost) END AS avg_cost
FROM rec x JOIN routed2 r ON x.row_id = r.row_id GROUP BY ALL
