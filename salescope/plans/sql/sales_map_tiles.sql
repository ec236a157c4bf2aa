-- sales_map_tiles: reference result in DuckDB SQL over the tables as views.
WITH msgs AS (
  SELECT * FROM sale_events
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1
),
points AS (
  SELECT longitude AS lon, radians(greatest(-85.05112878, least(85.05112878, latitude))) AS p
  FROM msgs WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT CAST(zoom AS INT) AS zoom,
  CAST(greatest(0, least(2 ** zoom - 1, floor((lon + 180) / 360 * 2 ** zoom))) AS INT) AS x,
  CAST(greatest(0, least(2 ** zoom - 1, floor((1 - ln(tan(p) + 1 / cos(p)) / pi()) / 2 * 2 ** zoom))) AS INT) AS y,
  count(*) AS sales
FROM points, range(13) AS levels(zoom) GROUP BY ALL
