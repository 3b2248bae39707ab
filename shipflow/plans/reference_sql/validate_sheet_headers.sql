-- validate_sheet_headers: DuckDB statement of the query's result over the desk's tables.
WITH req AS (SELECT ['订单号', '订单时间', '店铺', '名称', '型号', '数量', '姓名', '地址1', '地址2', '城市', '州', '邮编'] AS r)
SELECT sheet_id, batch_date, merchant, file_name,
  list_filter(r, lambda x: NOT list_contains(header, x)) AS missing,
  list_filter(header, lambda x: NOT coalesce(list_contains(r || ['最晚发货时间', '承运中介'], x), false)) AS extra,
  len(list_filter(r, lambda x: NOT list_contains(header, x))) = 0 AS ok
FROM sheet_files, req
