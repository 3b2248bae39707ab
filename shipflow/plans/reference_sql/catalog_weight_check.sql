-- catalog_weight_check: DuckDB statement of the query's result over the desk's tables.
WITH {accepted},
lines AS (SELECT *, regexp_replace(regexp_replace(order_id, '^\s+|\s+$', '', 'g'), '^([0-9]+)\.0$', '\1') AS k, count(*) OVER (PARTITION BY batch_date, regexp_replace(regexp_replace(order_id, '^\s+|\s+$', '', 'g'), '^([0-9]+)\.0$', '\1')) AS n FROM acc),
lab AS (SELECT DISTINCT *, regexp_replace(regexp_replace(order_id, '^\s+|\s+$', '', 'g'), '^([0-9]+)\.0$', '\1') AS k FROM label_tracking WHERE cost IS NOT NULL AND weight_oz > 0),
unit AS (SELECT a.sku, l.weight_oz / 16 / a.quantity AS w FROM lab l JOIN lines a ON l.k = a.k AND l.batch_date = a.batch_date
  WHERE a.n = 1 AND a.sku IS NOT NULL AND a.quantity >= 1),
med AS (SELECT sku, count(*) AS labels, median(w) AS billed_weight FROM unit GROUP BY sku)
SELECT m.sku, m.labels, m.billed_weight, c.weight AS catalog_weight,
  CASE WHEN c.weight <> 0 THEN m.billed_weight / CAST(c.weight AS DOUBLE) END AS ratio
FROM med m LEFT JOIN sku_catalog c ON m.sku = c.sku
