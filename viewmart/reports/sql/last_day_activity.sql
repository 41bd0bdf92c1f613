SELECT contract, app_name, log_date AS latest_date, (DATE '2022-05-01' - log_date)::INT AS days_since,
       count(*) AS row_count, coalesce(sum(total_duration), 0)::BIGINT AS duration_sum
FROM (
    SELECT * FROM watch_log
    WHERE length(contract) > 1
    QUALIFY log_date = max(log_date) OVER (PARTITION BY contract)
)
GROUP BY contract, app_name, log_date
