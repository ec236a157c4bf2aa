-- reward_spend_state: reference result in DuckDB SQL over the tables as views.
WITH msgs AS (
  SELECT * FROM sale_events
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1
),
m AS (
  SELECT seq, customer_id, CAST(price AS DECIMAL(18,2)) * quantity AS amt, email FROM msgs WHERE customer_id IS NOT NULL AND quantity IS NOT NULL AND isfinite(price)
),
run AS (
  SELECT m.customer_id, m.seq, m.email,
    coalesce(CAST(s.total_spend AS DECIMAL(18,2)), 0)
      + sum(m.amt) OVER (PARTITION BY m.customer_id ORDER BY m.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tot
  FROM m LEFT JOIN spend_state s ON s.customer_id = m.customer_id
),
agg AS (
  SELECT customer_id, arg_max(tot, seq) AS total, max(tot) AS peak,
    arg_max(email, seq) FILTER (WHERE email IS NOT NULL) AS email
  FROM run GROUP BY customer_id
)
SELECT coalesce(a.customer_id, s.customer_id) AS customer_id,
  coalesce(a.email, s.email, '') AS email,
  coalesce(CAST(a.total AS DOUBLE), s.total_spend) AS total_spend,
  coalesce(s.rewarded, false) OR coalesce(a.peak >= 5000, false) AS rewarded
FROM agg a FULL OUTER JOIN spend_state s ON a.customer_id = s.customer_id
