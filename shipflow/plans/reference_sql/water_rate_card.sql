-- water_rate_card: DuckDB statement of the query's result over the desk's tables.
SELECT batch_date, order_id, item_label, tracking_number, CAST(CASE WHEN item_label IN ('YX2425', 'YS-06 x6') THEN 4.80 WHEN coalesce(contains(item_label, 'HL-01'), false) THEN 1.50 WHEN item_label = 'HE-M001' THEN 1.50 ELSE 3.00 END AS DECIMAL(12,2)) AS cost FROM water_tracking
