-- read_merchant_batches: DuckDB statement of the query's result over the desk's tables.
SELECT l.row_id, l.sheet_id, s.batch_date, s.merchant, s.file_name, l.order_id, l.sku, l.quantity
FROM order_lines l JOIN sheet_files s ON l.sheet_id = s.sheet_id WHERE s.merchant IN ('DCZ', 'Crafty')
