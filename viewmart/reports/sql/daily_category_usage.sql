SELECT log_date, category, count(*) AS view_count, count(DISTINCT contract) AS contracts,
       sum(total_duration)::BIGINT AS watch_seconds, median(total_duration) AS median_seconds,
       sum(total_duration) / sum(sum(total_duration)) OVER (PARTITION BY log_date) AS day_share
FROM ({{ views }})
WHERE log_date IS NOT NULL
GROUP BY log_date, category
