-- cast_order_key: DuckDB statement of the query's result over the desk's tables.
SELECT batch_date, file_name, order_id, regexp_replace(regexp_replace(order_id, '^\s+|\s+$', '', 'g'), '^([0-9]+)\.0$', '\1') AS order_key FROM label_tracking
