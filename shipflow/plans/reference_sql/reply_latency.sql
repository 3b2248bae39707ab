-- reply_latency: DuckDB statement of the query's result over the desk's tables.
SELECT batch_date, count(DISTINCT file_name) AS files, count(*) AS rows,
  min(h) AS first_hours, max(h) AS last_hours, count(*) FILTER (WHERE h >= 24) AS rows_a_day_late
FROM (SELECT *, CAST(epoch_us(arrived_at) - epoch_us(CAST(batch_date + 1 AS TIMESTAMP)) AS DOUBLE) / 3600000000.0 AS h FROM label_tracking)
GROUP BY batch_date
