SELECT window_start, window_start + 7 AS window_end, category, count(*) AS view_count,
       sum(total_duration)::BIGINT AS watch_seconds
FROM (SELECT *, log_date - unnest(range(7))::INT AS window_start FROM ({{ views }}) WHERE log_date IS NOT NULL)
GROUP BY window_start, category
