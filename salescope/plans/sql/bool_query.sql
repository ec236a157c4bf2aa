-- bool_query: reference result in DuckDB SQL over the tables as views.
WITH msgs AS (
  SELECT * FROM sale_events
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1
),
docs AS (
  SELECT * FROM msgs
  WHERE NOT (order_id IS NULL AND customer_id IS NULL AND product_id IS NULL AND timestamp IS NULL AND product_name IS NULL AND quantity IS NULL AND price IS NULL AND category IS NULL AND country IS NULL AND city IS NULL AND latitude IS NULL AND longitude IS NULL AND card_number IS NULL AND first_name IS NULL AND last_name IS NULL AND email IS NULL)
),
tok AS (
  SELECT seq, country, list_transform(regexp_extract_all(product_name, '[\p{L}\p{N}]+'), lambda t: lower(t)) AS t FROM docs WHERE product_name IS NOT NULL
),
stats AS (
  SELECT CAST(count(*) AS DOUBLE) AS n, avg(len(t)) AS avgdl,
    CAST(count(*) FILTER (WHERE list_contains(t, 'phone')) AS DOUBLE) AS df0
  FROM tok
),
hits AS (
  SELECT seq, len(t) AS dl, len(list_filter(t, lambda x: x = 'phone')) AS tf0 FROM tok WHERE (list_contains(t, 'phone')) AND country = 'Kenya'
),
scored AS (
  SELECT seq, CASE WHEN tf0 > 0 THEN ln(1 + (n - df0 + 0.5) / (df0 + 0.5)) * 2.2 * tf0 / (tf0 + 1.2 * (0.25 + 0.75 * dl / avgdl)) ELSE 0 END AS score FROM hits, stats
)
SELECT seq, score FROM scored
