-- geo_point: reference result in DuckDB SQL over the tables as views.
WITH msgs AS (
  SELECT * FROM sale_events
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1
)
SELECT seq, CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
  THEN {'lat': latitude, 'lon': longitude} END AS point
FROM msgs
