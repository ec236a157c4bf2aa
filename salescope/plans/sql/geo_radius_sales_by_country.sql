-- geo_radius_sales_by_country: reference result in DuckDB SQL over the tables as views.
WITH msgs AS (
  SELECT * FROM sale_events
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1
),
docs AS (
  SELECT * FROM msgs
  WHERE NOT (order_id IS NULL AND customer_id IS NULL AND product_id IS NULL AND timestamp IS NULL AND product_name IS NULL AND quantity IS NULL AND price IS NULL AND category IS NULL AND country IS NULL AND city IS NULL AND latitude IS NULL AND longitude IS NULL AND card_number IS NULL AND first_name IS NULL AND last_name IS NULL AND email IS NULL)
),
near AS (
  SELECT * FROM docs WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND 2 * 6371.0087714 * asin(sqrt(least(1.0, pow(sin(radians(-1.286389 - latitude) / 2), 2) + cos(radians(latitude)) * cos(radians(-1.286389)) * pow(sin(radians(36.817223 - longitude) / 2), 2)))) <= 10
)
SELECT country, count(*) AS doc_count,
  CAST(coalesce(sum(CASE WHEN isfinite(price) AND quantity IS NOT NULL THEN CAST(price AS DECIMAL(18,2)) * quantity END), 0) AS DOUBLE) AS total
FROM near GROUP BY country
