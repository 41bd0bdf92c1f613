WITH visits AS (
    SELECT *, min(monday) OVER (PARTITION BY contract) AS cohort_week
    FROM (
        SELECT DISTINCT contract, date_trunc('week', log_date)::DATE AS monday
        FROM watch_log WHERE length(contract) > 1 AND log_date IS NOT NULL
    )
), sizes AS (
    SELECT cohort_week, count(DISTINCT contract) AS cohort_size FROM visits GROUP BY cohort_week
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS week_offset, cohort_size,
       count(*) AS active_contracts, count(*) / cohort_size AS retention
FROM visits JOIN sizes USING (cohort_week)
GROUP BY cohort_week, monday, cohort_size
