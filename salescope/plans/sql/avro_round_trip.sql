-- avro_round_trip: reference result in DuckDB SQL over the tables as views.
WITH msgs AS (
  SELECT * FROM sale_events
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1
)
SELECT seq, batch_id, order_id, customer_id, product_id, timestamp, product_name, quantity, price, category, country, city, latitude, longitude, card_number, first_name, last_name, email, CAST(NULL AS VARCHAR) AS channel FROM msgs
