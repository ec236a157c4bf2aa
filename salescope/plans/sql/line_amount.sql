-- line_amount: reference result in DuckDB SQL over the tables as views.
WITH msgs AS (
  SELECT * FROM sale_events
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1
)
SELECT seq, CAST(CAST(price AS DECIMAL(18,2)) * quantity AS DOUBLE) AS amount
FROM msgs WHERE isfinite(price) AND quantity IS NOT NULL
