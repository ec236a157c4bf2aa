-- repeat_purchases: reference result in DuckDB SQL over the tables as views.
WITH msgs AS (
  SELECT * FROM sale_events
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1
),
used AS (
  SELECT seq, customer_id, order_id, CAST(price AS DECIMAL(18,2)) * quantity AS amount
  FROM msgs WHERE customer_id IS NOT NULL AND quantity IS NOT NULL AND isfinite(price)
),
running AS (
  SELECT seq, customer_id, sum(amount) OVER (PARTITION BY customer_id ORDER BY seq) AS total FROM used
),
won AS (
  SELECT customer_id, min(seq) AS reward_seq, arg_min(total, seq) AS spend_before
  FROM running WHERE total >= 5000 GROUP BY customer_id
),
orders AS (
  SELECT customer_id, order_id, min(seq) AS first_seq, sum(amount) AS amount
  FROM used WHERE order_id IS NOT NULL GROUP BY customer_id, order_id
)
SELECT w.customer_id, w.reward_seq, CAST(w.spend_before AS DOUBLE) AS spend_before,
  count(o.order_id) AS repeat_orders, CAST(coalesce(sum(o.amount), 0) AS DOUBLE) AS repeat_spend
FROM won w LEFT JOIN orders o ON o.customer_id = w.customer_id AND o.first_seq > w.reward_seq
GROUP BY ALL
