WITH offered AS (
    SELECT 1 AS first_write, 4 AS last_write, total_duration FROM watch_log
    UNION ALL
    SELECT 4, 5, _source.TotalDuration FROM log_resends
)
SELECT write_no, save_mode, write_no = 2 AS refused, count(first_write) AS row_count,
       coalesce(sum(total_duration), 0)::BIGINT AS duration_sum
FROM (VALUES (1, 'error'), (2, 'error'), (3, 'ignore'), (4, 'append'), (5, 'overwrite')) w(write_no, save_mode)
LEFT JOIN offered ON write_no BETWEEN first_write AND last_write
GROUP BY write_no, save_mode
