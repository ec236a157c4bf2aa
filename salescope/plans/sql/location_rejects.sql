-- location_rejects: reference result in DuckDB SQL over the tables as views.
WITH msgs AS (
  SELECT * FROM sale_events
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1
)
SELECT seq,
  CASE WHEN order_id IS NULL AND customer_id IS NULL AND product_id IS NULL AND timestamp IS NULL AND product_name IS NULL AND quantity IS NULL AND price IS NULL AND category IS NULL AND country IS NULL AND city IS NULL AND latitude IS NULL AND longitude IS NULL AND card_number IS NULL AND first_name IS NULL AND last_name IS NULL AND email IS NULL THEN 'null_record'
    WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_coordinates'
    ELSE 'out_of_range_coordinates' END AS reason
FROM msgs WHERE NOT coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false)
