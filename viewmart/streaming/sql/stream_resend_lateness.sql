SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS row_count,
       count(*) FILTER (days IS NULL) AS undated_rows, count(*) FILTER (days > 2) AS late_rows,
       max(days)::INT AS max_lag_days
FROM (SELECT arrived_at, arrived_at::DATE - {{ file_date }} AS days FROM log_resends)
GROUP BY ALL
