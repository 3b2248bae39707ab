-- cheapest_carrier: DuckDB statement of the query's result over the desk's tables.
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
past AS (SELECT DISTINCT * FROM label_tracking WHERE cost IS NOT NULL AND coalesce(status <> 'Voided', true)),
flagged AS (SELECT p.*, substr(p.zipcode, 1, 5) IN (SELECT zip5 FROM zips) IS TRUE AS listed, upper(carrier) AS c FROM past p),
lines AS (SELECT m.*, substr(m.zipcode, 1, 5) IN (SELECT zip5 FROM zips) IS TRUE AS listed FROM lm m),
mean AS (SELECT l.row_id, sum(CAST(f.cost * 100 AS BIGINT)) FILTER (f.c = 'USPS') AS us, count(*) FILTER (f.c = 'USPS') AS un,
    sum(CAST(f.cost * 100 AS BIGINT)) FILTER (f.c = 'UPS') AS ps, count(*) FILTER (f.c = 'UPS') AS pn
  FROM lines l JOIN flagged f ON regexp_replace(f.rubber_stamp_1, '^\s+|\s+$', '', 'g') = regexp_replace(l.order_items, '^\s+|\s+$', '', 'g') AND f.country = l.country AND f.listed = l.listed AND f.arrived_at < l.batch_date
  GROUP BY l.row_id),
cents AS (SELECT row_id, CAST((2 * us + un) // nullif(2 * un, 0) AS DOUBLE) / 100 AS usps_cost, CAST((2 * ps + pn) // nullif(2 * pn, 0) AS DOUBLE) / 100 AS ups_cost FROM mean)
SELECT l.row_id, l.batch_date, l.merchant_name AS merchant, w.lane, c.usps_cost, c.ups_cost,
  CASE WHEN usps_cost <= ups_cost THEN 'USPS' WHEN ups_cost < usps_cost THEN 'UPS' END AS cheapest
FROM lines l JOIN weighed w ON l.row_id = w.row_id LEFT JOIN cents c ON l.row_id = c.row_id
