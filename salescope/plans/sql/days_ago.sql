-- days_ago: reference result in DuckDB SQL over the tables as views.
SELECT request_id, to_timestamp(CAST(floor((epoch(now_ts) - days_back * 86400) / 86400) * 86400 AS BIGINT)) AS lower_bound
FROM search_requests WHERE kind = 'time_range'
