-- customer_spend: reference result in DuckDB SQL over the tables as views.
WITH msgs AS (
  SELECT * FROM sale_events
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1
),
spend AS (
  SELECT customer_id,
    coalesce(arg_max(email, seq) FILTER (WHERE email IS NOT NULL), '') AS email,
    CAST(sum(CAST(price AS DECIMAL(18,2)) * quantity) AS DOUBLE) AS total_spend
  FROM msgs WHERE customer_id IS NOT NULL AND quantity IS NOT NULL AND isfinite(price)
  GROUP BY customer_id
)
SELECT customer_id, email, total_spend FROM spend
