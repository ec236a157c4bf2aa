-- distinct_customers_by_country_approx: reference result in DuckDB SQL over the tables as views.
WITH msgs AS (
  SELECT * FROM sale_events
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1
)
SELECT country, count(DISTINCT customer_id) AS customers
FROM msgs WHERE country IS NOT NULL GROUP BY country
