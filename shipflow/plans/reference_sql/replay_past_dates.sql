-- replay_past_dates: DuckDB statement of the query's result over the desk's tables.
WITH {accepted},
flagged AS (SELECT *,
    EXISTS (SELECT 1 FROM surcharge_zips z WHERE substr(z.zipcode, 1, 5) = substr(acc.zip, 1, 5)) AS listed_today,
    EXISTS (SELECT 1 FROM surcharge_zip_periods p WHERE substr(p.zipcode, 1, 5) = substr(acc.zip, 1, 5)
            AND p.valid_from <= acc.batch_date AND (p.valid_to IS NULL OR p.valid_to > acc.batch_date)) AS listed_then
  FROM acc),
held AS (SELECT a.row_id, p.weight, row_number() OVER (PARTITION BY a.row_id ORDER BY p.valid_from DESC, p.weight DESC) AS r
  FROM acc a JOIN sku_catalog_periods p ON a.sku = p.sku AND p.valid_from <= a.batch_date AND (p.valid_to IS NULL OR p.valid_to > a.batch_date)),
lanes AS (SELECT *, CASE WHEN (CASE WHEN has_broker_hint THEN coalesce(merchant = 'Crafty' AND broker_hint = '水', false) ELSE coalesce(merchant = 'Crafty' AND ((state IN ('FL', 'AK', 'PR', 'HI') AND sku IN ('XMYQSB', 'QSB-01', 'YS-10', 'YS-06')) OR sku IN ('HE-M001', 'JHH-OG06白', 'JHH-OG06灰')), false) END) THEN 'water'
         WHEN coalesce(sku IN ('MY-FYY-01', 'MY-FYY-03', 'MY-FYY-03-PDD') AND state IN ('AK', 'PR', 'HI'), false) THEN 'priority'
         WHEN listed_then OR coalesce(sku IN ('MY-FYY-01', 'MY-FYY-03', 'MY-FYY-03-PDD'), false) THEN 'postal'
         ELSE 'default' END AS lane,
    CASE WHEN (CASE WHEN has_broker_hint THEN coalesce(merchant = 'Crafty' AND broker_hint = '水', false) ELSE coalesce(merchant = 'Crafty' AND ((state IN ('FL', 'AK', 'PR', 'HI') AND sku IN ('XMYQSB', 'QSB-01', 'YS-10', 'YS-06')) OR sku IN ('HE-M001', 'JHH-OG06白', 'JHH-OG06灰')), false) END) THEN 'water'
         WHEN coalesce(sku IN ('MY-FYY-01', 'MY-FYY-03', 'MY-FYY-03-PDD') AND state IN ('AK', 'PR', 'HI'), false) THEN 'priority'
         WHEN listed_today OR coalesce(sku IN ('MY-FYY-01', 'MY-FYY-03', 'MY-FYY-03-PDD'), false) THEN 'postal'
         ELSE 'default' END AS today_lane FROM flagged)
SELECT l.row_id, l.batch_date, l.merchant, l.lane,
  CAST(row_number() OVER (PARTITION BY l.batch_date, l.merchant ORDER BY CASE l.lane WHEN 'water' THEN 1 WHEN 'priority' THEN 2 WHEN 'postal' THEN 3 ELSE 4 END,
    l.quantity NULLS LAST, l.sku NULLS LAST, l.order_time NULLS LAST, l.row_id) AS INTEGER) AS pick_seq,
  h.weight * l.quantity AS shipment_weight, l.today_lane, c.weight * l.quantity AS today_weight
FROM lanes l LEFT JOIN held h ON l.row_id = h.row_id AND h.r = 1 LEFT JOIN sku_catalog c ON l.sku = c.sku
