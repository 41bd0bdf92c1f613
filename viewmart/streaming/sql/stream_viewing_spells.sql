SELECT contract, min(log_date) AS first_date, max(log_date) AS last_date, count(*) AS row_count,
       sum(total_duration)::BIGINT AS watch_seconds
FROM (
    SELECT *, log_date - (dense_rank() OVER (PARTITION BY contract ORDER BY log_date))::INT AS spell
    FROM watch_log
    WHERE log_date IS NOT NULL AND length(contract) > 1 AND total_duration > 0
)
GROUP BY contract, spell
