SELECT log_date, count(*) AS record_count, coalesce(sum(total_duration), 0)::BIGINT AS duration_sum
FROM (SELECT DISTINCT * FROM watch_log)
GROUP BY log_date
