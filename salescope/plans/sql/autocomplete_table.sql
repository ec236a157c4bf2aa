-- autocomplete_table: reference result in DuckDB SQL over the tables as views.
WITH docs AS (SELECT DISTINCT seq, product_name FROM sale_events WHERE product_name IS NOT NULL),
counts AS (SELECT product_name, count(*) AS n FROM docs GROUP BY ALL),
words AS (
  SELECT product_name, n, unnest(list_transform(regexp_extract_all(product_name, '[\p{L}\p{N}]+'), lambda t: lower(t))) AS word
  FROM counts
),
lengths AS (SELECT *, unnest(range(1, length(word) + 1)) AS i FROM words),
starts AS (SELECT DISTINCT substring(word, 1, i) AS prefix, product_name, n FROM lengths)
SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY n DESC, product_name) AS rank, product_name AS suggestion, n AS doc_count
FROM starts
QUALIFY rank <= 10
