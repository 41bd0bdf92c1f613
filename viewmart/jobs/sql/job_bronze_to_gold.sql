WITH records AS (SELECT *, 0 AS peers FROM watch_log WHERE log_date BETWEEN '2022-04-01' AND '2022-04-30')
{{ gold_profiles }}
