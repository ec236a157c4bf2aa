-- latest_email: reference result in DuckDB SQL over the tables as views.
WITH msgs AS (
  SELECT * FROM sale_events
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1
)
SELECT customer_id, coalesce(arg_max(email, seq) FILTER (WHERE email IS NOT NULL), '') AS email
FROM msgs WHERE customer_id IS NOT NULL GROUP BY customer_id
