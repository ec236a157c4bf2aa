-- reward_outbox_job: reference result in DuckDB SQL over the tables as views.
WITH msgs AS (
  SELECT * FROM sale_events
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1
),
m AS (
  SELECT seq, customer_id, CAST(price AS DECIMAL(18,2)) * quantity AS amt, email FROM msgs
  WHERE customer_id IS NOT NULL AND quantity IS NOT NULL AND isfinite(price)
),
run AS (
  SELECT m.customer_id, m.seq,
    coalesce(CAST(s.total_spend AS DECIMAL(18,2)), 0)
      + sum(m.amt) OVER w AS tot,
    coalesce(last_value(m.email IGNORE NULLS) OVER w, s.email, '') AS kept,
    coalesce(s.rewarded, false) AS rewarded
  FROM m LEFT JOIN spend_state s ON s.customer_id = m.customer_id
  WINDOW w AS (PARTITION BY m.customer_id ORDER BY m.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
firsts AS (
  SELECT customer_id, arg_min(kept, seq) AS email FROM run WHERE tot >= 5000 AND NOT rewarded GROUP BY customer_id
)
SELECT customer_id, 'rewards@example.com' AS sender, email AS recipient,
  'A discount for your next order' AS subject,
  'Your purchases have earned you 10% off your next order.
Enter the code CONGRATS10 at checkout to use it.
' AS body
FROM firsts WHERE regexp_matches(email, '[^\x00-\x20]')
