-- email_disagreement: reference result in DuckDB SQL over the tables as views.
WITH msgs AS (
  SELECT * FROM sale_events
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1
),
per AS (
  SELECT customer_id, arg_max_null(email, seq) AS table_email,
    coalesce(arg_max(email, seq) FILTER (WHERE email IS NOT NULL), '') AS reward_email
  FROM msgs WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, table_email, reward_email FROM per WHERE table_email IS DISTINCT FROM reward_email
