-- bought_together: reference result in DuckDB SQL over the tables as views.
WITH baskets AS (
  SELECT DISTINCT order_id, product_id FROM sale_events WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
held AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY ALL),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY ALL
)
SELECT product_a, product_b, orders,
  orders * (SELECT count(DISTINCT order_id) FROM baskets)::DOUBLE / (x.n::DOUBLE * y.n) AS lift
FROM pairs JOIN held x ON x.product_id = product_a JOIN held y ON y.product_id = product_b
