SELECT log_date, contract, app_name,
       CASE WHEN log_date < DATE '2022-05-01' - 14 THEN 'summary' ELSE 'bronze' END AS tier,
       count(*) AS row_count,
       coalesce(sum(total_duration), 0)::BIGINT AS duration_sum,
       coalesce(sum(total_duration) FILTER (total_duration > 0), 0)::BIGINT AS watch_seconds
FROM watch_log
GROUP BY log_date, contract, app_name
