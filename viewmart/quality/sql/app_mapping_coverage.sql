SELECT app_name, coalesce({{ app_category }}, 'Unknown') AS category, count(*) AS row_count,
       count(DISTINCT contract) FILTER (length(contract) > 1) AS contracts,
       coalesce(sum(total_duration) FILTER (total_duration > 0), 0)::BIGINT AS watch_seconds,
       count(*) / (SELECT count(*) FROM watch_log) AS row_share
FROM watch_log
GROUP BY app_name
