-- Shared step: the bronze rows that count as watching.
SELECT *, {{ app_category }} AS category
FROM watch_log
WHERE length(contract) > 1 AND total_duration > 0 AND category IS NOT NULL
