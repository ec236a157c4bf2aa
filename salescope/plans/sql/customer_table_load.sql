-- customer_table_load: reference result in DuckDB SQL over the tables as views.
WITH msgs AS (
  SELECT * FROM sale_events
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1
),
latest AS (
  SELECT customer_id, first_name, last_name, country, email, city FROM msgs
  WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) = 1
)
SELECT * FROM latest
UNION ALL
SELECT customer_id, first_name, last_name, country, email, city FROM customer_rows
WHERE customer_id NOT IN (SELECT customer_id FROM latest)
