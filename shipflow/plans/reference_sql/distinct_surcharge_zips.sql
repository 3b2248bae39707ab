-- distinct_surcharge_zips: DuckDB statement of the query's result over the desk's tables.
WITH zips AS (SELECT substr(zipcode, 1, 5) AS zip5, bool_or(list_name = 'remote') AS on_remote, bool_or(list_name = 'das') AS on_das FROM surcharge_zips GROUP BY 1) SELECT * FROM zips
