-- late_order_sheets: DuckDB statement of the query's result over the desk's tables.
WITH clean AS (SELECT * FROM order_lines WHERE NOT (order_id IS NULL AND order_time IS NULL AND ship_by_time IS NULL AND store IS NULL AND product_name IS NULL AND sku IS NULL AND quantity IS NULL AND recipient IS NULL AND address1 IS NULL AND address2 IS NULL AND city IS NULL AND state IS NULL AND zip IS NULL AND broker_hint IS NULL)),
s AS (SELECT *, coalesce(list_contains(header, '承运中介'), false) AS has, CAST(batch_date + 1 AS TIMESTAMP) AS eod FROM sheet_files),
fh AS (SELECT batch_date, min(received_at) AS first_hint FROM s WHERE has GROUP BY 1),
n AS (SELECT sheet_id, count(*) AS lines FROM clean GROUP BY 1)
SELECT s.sheet_id, s.batch_date, s.merchant, s.received_at,
  CAST(epoch_us(s.received_at) - epoch_us(s.eod) AS DOUBLE) / 3600000000.0 AS hours_late,
  coalesce(n.lines, 0) AS lines, s.has AND s.received_at <= fh.first_hint AS adds_broker_column
FROM s LEFT JOIN fh ON s.batch_date = fh.batch_date LEFT JOIN n ON s.sheet_id = n.sheet_id
WHERE s.received_at >= s.eod
