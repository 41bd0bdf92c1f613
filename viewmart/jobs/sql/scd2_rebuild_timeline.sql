WITH observations AS (
    SELECT * FROM (
        SELECT contract, plan_code, area, status, effective_time, 0 AS is_update FROM contract_dim
        UNION ALL
        SELECT contract, plan_code, area, status, effective_time, 1 FROM contract_updates
    )
    WHERE contract IS NOT NULL AND effective_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY contract, effective_time
        ORDER BY is_update DESC, plan_code DESC NULLS LAST, area DESC NULLS LAST, status DESC NULLS LAST
    ) = 1
), starts AS (
    SELECT * FROM observations
    WINDOW w AS (PARTITION BY contract ORDER BY effective_time)
    QUALIFY row_number() OVER w = 1 OR plan_code IS DISTINCT FROM lag(plan_code) OVER w
         OR area IS DISTINCT FROM lag(area) OVER w OR status IS DISTINCT FROM lag(status) OVER w
)
SELECT contract, plan_code, area, status, lead(effective_time) OVER w IS NULL AS is_current, effective_time,
       lead(effective_time) OVER w AS end_time
FROM starts
WINDOW w AS (PARTITION BY contract ORDER BY effective_time)
