-- customer_profiles: reference result in DuckDB SQL over the tables as views.
WITH msgs AS (
  SELECT * FROM sale_events
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1
)
SELECT seq, customer_id, first_name, last_name, country, email, city
FROM msgs WHERE customer_id IS NOT NULL
