-- masked_transactions: reference result in DuckDB SQL over the tables as views.
WITH msgs AS (
  SELECT * FROM sale_events
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1
)
SELECT seq, order_id, customer_id, product_id, product_name, quantity, price,
  epoch_ms(timestamp) AS timestamp,
  CASE WHEN card_number IS NULL OR length(card_number) < 4 THEN '****' ELSE '****-****-****-' || right(card_number, 4) END AS card_masked
FROM msgs
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
  AND timestamp IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
