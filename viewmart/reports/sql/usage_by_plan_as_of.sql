WITH attributed AS (
    SELECT v.*, d.contract IS NOT NULL AS has_version, plan_code
    FROM (SELECT *, row_number() OVER () AS view_no FROM ({{ views }}) WHERE log_date IS NOT NULL) v
    LEFT JOIN contract_dim d
           ON v.contract = d.contract AND effective_time <= log_date
          AND coalesce(end_time, 'infinity') > log_date
    QUALIFY row_number() OVER (PARTITION BY view_no ORDER BY effective_time DESC, plan_code DESC NULLS LAST) = 1
)
SELECT has_version, plan_code, category, count(*) AS view_count, count(DISTINCT contract) AS contracts,
       sum(total_duration)::BIGINT AS watch_seconds
FROM attributed
GROUP BY ALL
