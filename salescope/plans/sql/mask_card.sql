-- mask_card: reference result in DuckDB SQL over the tables as views.
WITH msgs AS (
  SELECT * FROM sale_events
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1
)
SELECT seq, CASE WHEN card_number IS NULL OR length(card_number) < 4 THEN '****' ELSE '****-****-****-' || right(card_number, 4) END AS card_masked FROM msgs
