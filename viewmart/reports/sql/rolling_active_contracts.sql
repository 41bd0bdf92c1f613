SELECT d.log_date,
       count(DISTINCT contract) FILTER (w.log_date = d.log_date) AS daily_active,
       count(DISTINCT contract) AS weekly_active,
       daily_active / nullif(weekly_active, 0) AS stickiness
FROM (SELECT DATE '2022-04-01' + n::INT AS log_date FROM range(30) t(n)) d
LEFT JOIN (SELECT * FROM watch_log WHERE length(contract) > 1) w
       ON w.log_date BETWEEN d.log_date - 6 AND d.log_date
GROUP BY d.log_date
