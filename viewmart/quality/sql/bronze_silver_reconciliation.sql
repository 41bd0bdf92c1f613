SELECT log_date,
       CASE WHEN contract IS NULL OR length(contract) <= 1 THEN 'bad_contract'
            WHEN ({{ app_category }}) IS NULL THEN 'unknown_app'
            WHEN total_duration IS NULL OR total_duration <= 0 THEN 'bad_duration'
            ELSE 'kept' END AS outcome,
       count(*) AS row_count, coalesce(sum(total_duration), 0)::BIGINT AS duration_sum
FROM watch_log
GROUP BY ALL
