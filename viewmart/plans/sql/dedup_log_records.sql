WITH variants AS (SELECT *, count(*) AS n FROM watch_log WHERE log_id IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (n), (sum(n) OVER id)::BIGINT AS copies, count(*) OVER id > 1 AS has_conflict
FROM variants
WINDOW id AS (PARTITION BY log_id)
QUALIFY row_number() OVER (
    PARTITION BY log_id
    ORDER BY log_date DESC NULLS LAST, total_duration DESC NULLS LAST, contract DESC NULLS LAST,
             mac DESC NULLS LAST, app_name DESC NULLS LAST, score DESC NULLS LAST,
             log_type DESC NULLS LAST, log_index DESC NULLS LAST
) = 1
UNION ALL
SELECT *, 1, false FROM watch_log WHERE log_id IS NULL
