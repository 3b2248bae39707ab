-- broker_hint_presence: DuckDB statement of the query's result over the desk's tables.
SELECT batch_date, bool_or(coalesce(list_contains(header, '承运中介'), false)) AS has_broker_hint,
  count(*) AS sheets, count(*) FILTER (WHERE coalesce(list_contains(header, '承运中介'), false)) AS sheets_with_hint FROM sheet_files GROUP BY batch_date
