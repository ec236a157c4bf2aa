-- revenue_by_customer_country: reference result in DuckDB SQL over the tables as views.
WITH fresh AS (
  SELECT order_id, customer_id, quantity, price, timestamp FROM sale_events
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND timestamp IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1
),
orders AS (
  SELECT * FROM fresh
  UNION ALL
  SELECT order_id, customer_id, quantity, price, to_timestamp(timestamp / 1000) FROM transaction_rows
  WHERE order_id NOT IN (SELECT order_id FROM fresh)
),
profiles AS (
  SELECT customer_id, country FROM sale_events WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) = 1
),
homes AS (
  SELECT * FROM profiles
  UNION ALL
  SELECT customer_id, country FROM customer_rows WHERE customer_id NOT IN (SELECT customer_id FROM profiles)
)
SELECT CAST(date_trunc('month', o.timestamp) AS DATE) AS month, h.country, count(DISTINCT o.customer_id) AS customers,
  count(*) AS orders, CAST(coalesce(sum(CASE WHEN isfinite(price) THEN CAST(price AS DECIMAL(18,2)) * quantity END), 0) AS DOUBLE) AS revenue
FROM orders o LEFT JOIN homes h USING (customer_id) GROUP BY 1, 2
