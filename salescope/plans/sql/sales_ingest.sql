-- sales_ingest: reference result in DuckDB SQL over the tables as views.
WITH msgs AS (
  SELECT * FROM sale_events
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1
)
SELECT seq, batch_id, order_id, customer_id, product_id, timestamp, product_name, quantity, price, category, country, city, latitude, longitude, card_number, first_name, last_name, email FROM msgs
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND timestamp IS NOT NULL
  AND product_name IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL AND isfinite(price)
