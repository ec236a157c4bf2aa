-- customer_spend_updates: reference result in DuckDB SQL over the tables as views.
WITH msgs AS (
  SELECT * FROM sale_events
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1
),
upd AS (
  SELECT seq, customer_id,
    CAST(sum(CAST(price AS DECIMAL(18,2)) * quantity) OVER w AS DOUBLE) AS total_spend,
    coalesce(last_value(email IGNORE NULLS) OVER w, '') AS email
  FROM msgs WHERE customer_id IS NOT NULL AND quantity IS NOT NULL AND isfinite(price)
  WINDOW w AS (PARTITION BY customer_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT seq, customer_id, total_spend, email FROM upd
