-- combine_parcels: DuckDB statement of the query's result over the desk's tables.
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
parts AS (SELECT row_id, batch_date, merchant, broker, carrier, sku, quantity, shipment_weight, nullif(store, '') AS store, nullif(recipient, '') AS recipient,
    nullif(address1, '') AS address1, nullif(address2, '') AS address2, nullif(city, '') AS city, nullif(state, '') AS state, nullif(zip, '') AS zip FROM weighed),
keyed AS (SELECT *, CASE WHEN recipient IS NULL OR address1 IS NULL THEN row_id END AS alone FROM parts),
numbered AS (SELECT *, min(row_id) OVER (PARTITION BY batch_date, merchant, broker, carrier, store, recipient, address1, address2, city, state, zip, alone) AS parcel_id FROM keyed),
skus AS (SELECT parcel_id, sku, sum(quantity) AS units FROM numbered WHERE sku IS NOT NULL GROUP BY parcel_id, sku),
labels AS (SELECT parcel_id, string_agg(sku || CASE WHEN units >= 2 THEN ' x' || CAST(units AS VARCHAR) ELSE '' END, ' ' ORDER BY sku) AS item_label FROM skus GROUP BY parcel_id)
SELECT n.parcel_id, any_value(batch_date) AS batch_date, any_value(merchant) AS merchant, any_value(broker) AS broker, any_value(carrier) AS carrier,
  any_value(recipient) AS recipient, any_value(address1) AS address1, any_value(address2) AS address2, any_value(city) AS city, any_value(state) AS state,
  any_value(zip) AS zip, list(row_id ORDER BY row_id) AS row_ids, sum(quantity) AS units, any_value(l.item_label) AS item_label,
  CASE WHEN count(*) = count(shipment_weight) THEN sum(shipment_weight) END AS weight
FROM numbered n LEFT JOIN labels l ON n.parcel_id = l.parcel_id GROUP BY n.parcel_id
