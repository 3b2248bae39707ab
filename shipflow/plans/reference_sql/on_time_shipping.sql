-- on_time_shipping: DuckDB statement of the query's result over the desk's tables.
WITH {accepted},
due AS (SELECT *, regexp_replace(regexp_replace(order_id, '^\s+|\s+$', '', 'g'), '^([0-9]+)\.0$', '\1') AS k FROM acc WHERE ship_by_time IS NOT NULL),
lab AS (SELECT *, regexp_replace(regexp_replace(order_id, '^\s+|\s+$', '', 'g'), '^([0-9]+)\.0$', '\1') AS k FROM label_tracking
  WHERE ship_date IS NOT NULL AND coalesce(status NOT IN ('Voided', 'Error'), true)),
shipped AS (SELECT d.row_id, min(l.ship_date) AS ship_date FROM due d JOIN lab l ON d.k = l.k AND l.batch_date >= d.batch_date GROUP BY d.row_id)
SELECT batch_date, merchant, count(*) AS due_lines, count(*) FILTER (ship_date <= ship_by_time) AS on_time,
  count(*) FILTER (ship_date > ship_by_time) AS late, count(*) FILTER (ship_date IS NULL) AS no_ship_date
FROM due LEFT JOIN shipped USING (row_id) GROUP BY batch_date, merchant
