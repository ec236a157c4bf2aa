-- split_rejects: reference result in DuckDB SQL over the tables as views.
WITH msgs AS (
  SELECT * FROM sale_events
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1
),
tagged AS (
  SELECT seq, CASE WHEN order_id IS NULL AND customer_id IS NULL AND product_id IS NULL AND timestamp IS NULL AND product_name IS NULL AND quantity IS NULL AND price IS NULL AND category IS NULL AND country IS NULL AND city IS NULL AND latitude IS NULL AND longitude IS NULL AND card_number IS NULL AND first_name IS NULL AND last_name IS NULL AND email IS NULL THEN 'null_record'
    WHEN order_id IS NULL THEN 'null_order_id'
    WHEN customer_id IS NULL THEN 'null_customer_id'
    WHEN product_id IS NULL THEN 'null_product_id'
    WHEN timestamp IS NULL THEN 'null_timestamp'
    WHEN product_name IS NULL THEN 'null_product_name'
    WHEN quantity IS NULL THEN 'null_quantity'
    WHEN price IS NULL THEN 'null_price'
    WHEN NOT isfinite(price) THEN 'nonfinite_price' END AS reason,
  CASE WHEN card_number IS NULL OR length(card_number) < 4 THEN '****' ELSE '****-****-****-' || right(card_number, 4) END AS card_masked FROM msgs
)
SELECT seq, reason, card_masked FROM tagged WHERE reason IS NOT NULL
