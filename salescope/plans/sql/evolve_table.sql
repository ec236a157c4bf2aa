-- evolve_table: reference result in DuckDB SQL over the tables as views.
WITH msgs AS (
  SELECT * FROM sale_events
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1
)
SELECT seq, batch_id, order_id, customer_id, product_id, timestamp, product_name, quantity, price,
  CAST(NULL AS VARCHAR) AS category, country, city, CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude,
  CAST(NULL AS VARCHAR) AS card_number, CAST(NULL AS VARCHAR) AS first_name, CAST(NULL AS VARCHAR) AS last_name,
  CAST(NULL AS VARCHAR) AS email
FROM legacy_sale_events
UNION ALL
SELECT seq, batch_id, order_id, customer_id, product_id, timestamp, product_name, quantity, price, category, country, city, latitude, longitude, card_number, first_name, last_name, email FROM msgs
