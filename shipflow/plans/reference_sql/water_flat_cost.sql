-- water_flat_cost: DuckDB statement of the query's result over the desk's tables.
SELECT batch_date, order_id, item_label, tracking_number, CAST(3.80 AS DECIMAL(12,2)) AS cost FROM water_tracking
