-- sorted_order_workbooks: DuckDB statement of the query's result over the desk's tables.
WITH {accepted},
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
    CASE lane WHEN 'water' THEN 1 WHEN 'priority' THEN 2 WHEN 'postal' THEN 3 ELSE 4 END AS lane_order FROM routed)
SELECT strftime(batch_date, '%Y_%m_%d') || '_' || merchant || '_订单排序.xlsx' AS file_name,
  CAST(row_number() OVER (PARTITION BY batch_date, merchant ORDER BY lane_order, quantity NULLS LAST, sku NULLS LAST, order_time NULLS LAST, row_id) AS INTEGER) AS pick_seq,
  nullif(order_id, '') AS order_id, order_time, ship_by_time, nullif(store, '') AS store, nullif(product_name, '') AS product_name, nullif(sku, '') AS sku, quantity, nullif(recipient, '') AS recipient,
  nullif(address1, '') AS address1, nullif(address2, '') AS address2, nullif(city, '') AS city, nullif(state, '') AS state, nullif(zip, '') AS zip, broker, carrier, merchant
FROM routed2
