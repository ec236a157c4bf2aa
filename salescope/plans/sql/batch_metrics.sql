-- batch_metrics: reference result in DuckDB SQL over the tables as views.
SELECT batch_id, count(*) AS rows_read, count(DISTINCT seq) AS messages,
  count(DISTINCT seq) FILTER (WHERE country IS NOT NULL) AS with_country,
  count(DISTINCT seq) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS with_location
FROM sale_events GROUP BY batch_id
