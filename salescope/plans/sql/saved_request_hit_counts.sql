-- saved_request_hit_counts: reference result in DuckDB SQL over the tables as views.
WITH msgs AS (
  SELECT * FROM sale_events
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1
),
docs AS (
  SELECT * FROM msgs
  WHERE NOT (order_id IS NULL AND customer_id IS NULL AND product_id IS NULL AND timestamp IS NULL AND product_name IS NULL AND quantity IS NULL AND price IS NULL AND category IS NULL AND country IS NULL AND city IS NULL AND latitude IS NULL AND longitude IS NULL AND card_number IS NULL AND first_name IS NULL AND last_name IS NULL AND email IS NULL)
),
d AS (
  SELECT *, list_transform(regexp_extract_all(product_name, '[\p{L}\p{N}]+'), lambda t: lower(t)) AS t FROM docs
),
r AS (
  SELECT * FROM search_requests
  WHERE kind IN ('match', 'term', 'bool', 'range', 'time_range', 'geo_distance', 'phrase_prefix', 'match_all', 'count')
)
SELECT r.request_id, count(d.seq) FILTER (WHERE CASE r.kind
    WHEN 'match' THEN coalesce(list_has_any(d.t, list_transform(regexp_extract_all(r.text, '[\p{L}\p{N}]+'), lambda t: lower(t))), false)
    WHEN 'term' THEN coalesce(CASE r.field WHEN 'country' THEN d.country WHEN 'city' THEN d.city WHEN 'customer_id' THEN d.customer_id WHEN 'order_id' THEN d.order_id WHEN 'product_id' THEN d.product_id WHEN 'category' THEN d.category WHEN 'product_name' THEN d.product_name END = r.term_value, false)
    WHEN 'bool' THEN coalesce(list_has_any(d.t, list_transform(regexp_extract_all(r.text, '[\p{L}\p{N}]+'), lambda t: lower(t))), false) AND coalesce(d.country = r.term_value, false)
    WHEN 'range' THEN d.price IS NOT NULL AND NOT isnan(d.price) AND (r.gte IS NULL OR d.price >= r.gte) AND (r.lte IS NULL OR d.price <= r.lte)
    WHEN 'time_range' THEN coalesce(d.timestamp >= to_timestamp(CAST(floor((epoch(r.now_ts) - r.days_back * 86400) / 86400) * 86400 AS BIGINT)) AND d.timestamp <= r.now_ts, false)
    WHEN 'geo_distance' THEN coalesce(d.latitude BETWEEN -90 AND 90 AND d.longitude BETWEEN -180 AND 180 AND 2 * 6371.0087714 * asin(sqrt(least(1.0, pow(sin(radians(r.lat - d.latitude) / 2), 2) + cos(radians(d.latitude)) * cos(radians(r.lat)) * pow(sin(radians(r.lon - d.longitude) / 2), 2)))) <= r.distance_km, false)
    WHEN 'phrase_prefix' THEN coalesce(length(list_transform(regexp_extract_all(r.text, '[\p{L}\p{N}]+'), lambda t: lower(t))) > 0 AND contains(' ' || array_to_string(d.t, ' '), ' ' || array_to_string(list_transform(regexp_extract_all(r.text, '[\p{L}\p{N}]+'), lambda t: lower(t)), ' ')), false)
    ELSE true END) AS hits
FROM r CROSS JOIN d
GROUP BY r.request_id
