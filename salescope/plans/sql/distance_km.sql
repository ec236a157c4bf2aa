-- distance_km: reference result in DuckDB SQL over the tables as views.
WITH msgs AS (
  SELECT * FROM sale_events
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1
)
SELECT seq, 2 * 6371.0087714 * asin(sqrt(least(1.0, pow(sin(radians(-1.286389 - latitude) / 2), 2) + cos(radians(latitude)) * cos(radians(-1.286389)) * pow(sin(radians(36.817223 - longitude) / 2), 2)))) AS distance_km
FROM msgs WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
