-- autocomplete_suggestions: reference result in DuckDB SQL over the tables as views.
WITH msgs AS (
  SELECT * FROM sale_events
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1
),
docs AS (
  SELECT * FROM msgs
  WHERE NOT (order_id IS NULL AND customer_id IS NULL AND product_id IS NULL AND timestamp IS NULL AND product_name IS NULL AND quantity IS NULL AND price IS NULL AND category IS NULL AND country IS NULL AND city IS NULL AND latitude IS NULL AND longitude IS NULL AND card_number IS NULL AND first_name IS NULL AND last_name IS NULL AND email IS NULL)
)
SELECT product_name AS suggestion, count(*) AS doc_count FROM docs
WHERE length(list_transform(regexp_extract_all('wid', '[\p{L}\p{N}]+'), lambda t: lower(t))) > 0 AND contains(' ' || array_to_string(list_transform(regexp_extract_all(product_name, '[\p{L}\p{N}]+'), lambda t: lower(t)), ' '), ' ' || array_to_string(list_transform(regexp_extract_all('wid', '[\p{L}\p{N}]+'), lambda t: lower(t)), ' '))
GROUP BY product_name ORDER BY doc_count DESC, suggestion LIMIT 10
