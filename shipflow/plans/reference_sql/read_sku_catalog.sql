-- read_sku_catalog: DuckDB statement of the query's result over the desk's tables.
SELECT sku, weight, length, width, height FROM sku_catalog
