WITH daily AS (SELECT log_date, count(*) AS n FROM watch_log WHERE log_date IS NOT NULL GROUP BY log_date)
SELECT d.log_date, d.n AS row_count, median(earlier.n) AS baseline,
       CASE WHEN d.n < 0.5 * baseline THEN 'low' WHEN d.n > 1.5 * baseline THEN 'high' ELSE 'none' END AS alert
FROM daily d LEFT JOIN daily earlier ON d.log_date - earlier.log_date BETWEEN 1 AND 7
GROUP BY d.log_date, d.n
