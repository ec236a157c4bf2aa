-- country_count_updates: reference result in DuckDB SQL over the tables as views.
WITH msgs AS (
  SELECT * FROM sale_events
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1
)
SELECT seq, country, row_number() OVER (PARTITION BY country ORDER BY seq) AS count
FROM msgs WHERE country IS NOT NULL
