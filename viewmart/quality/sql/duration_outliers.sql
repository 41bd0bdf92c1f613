WITH views AS ({{ views }}), fences AS (
    SELECT category, quantile_cont(total_duration, 0.25) AS q1, quantile_cont(total_duration, 0.75) AS q3
    FROM views GROUP BY category
)
SELECT log_id, log_date, contract, category, total_duration, q3 + 3 * (q3 - q1) AS upper_fence
FROM views JOIN fences USING (category)
WHERE total_duration > upper_fence
