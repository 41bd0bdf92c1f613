SELECT * EXCLUDE (latest_date, active_days, monetary), {{ most_watched }} AS most_watch,
       latest_date, active_days, monetary
FROM (
    SELECT contract, {{ category_sums }}, max(log_date) AS latest_date, count(DISTINCT log_date) AS active_days,
           coalesce(sum(total_duration), 0)::BIGINT AS monetary
    FROM (SELECT *, {{ app_category }} AS category FROM watch_log)
    WHERE length(contract) > 1 AND log_date IS NOT NULL
    GROUP BY contract
)
