SELECT log_date,
       sum(sign)::BIGINT AS row_change,
       coalesce(sum(sign * total_duration), 0)::BIGINT AS duration_change
FROM (
    SELECT log_date, total_duration, 1 AS sign FROM ({{ corrected_records }})
    UNION ALL
    SELECT log_date, total_duration, -1 FROM watch_log
)
GROUP BY log_date
HAVING row_change <> 0 OR duration_change <> 0
