-- has_recipient: reference result in DuckDB SQL over the tables as views.
SELECT DISTINCT email, regexp_matches(email, '[^\x00-\x20]') AS usable
FROM sale_events WHERE email IS NOT NULL
