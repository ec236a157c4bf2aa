-- location_index_load: reference result in DuckDB SQL over the tables as views.
WITH msgs AS (
  SELECT * FROM sale_events
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1
)
SELECT seq, customer_id, {'lat': latitude, 'lon': longitude} AS location, timestamp
FROM msgs WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
