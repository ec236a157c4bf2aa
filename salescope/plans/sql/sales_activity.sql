-- sales_activity: reference result in DuckDB SQL over the tables as views.
WITH msgs AS (
  SELECT * FROM sale_events
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1
)
SELECT date_trunc('hour', timestamp) AS hour, country, count(*) AS sales,
  CAST(coalesce(sum(CASE WHEN isfinite(price) THEN CAST(price AS DECIMAL(18,2)) * quantity END), 0) AS DOUBLE) AS revenue
FROM msgs WHERE timestamp IS NOT NULL GROUP BY ALL
