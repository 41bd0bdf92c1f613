SELECT date_trunc('month', effective_time)::DATE AS month, old_plan, new_plan, count(*) AS moves
FROM (
    SELECT effective_time, max(plan_code) AS new_plan,
           lag(max(plan_code)) OVER (PARTITION BY contract ORDER BY effective_time) AS old_plan
    FROM contract_dim
    WHERE plan_code IS NOT NULL
    GROUP BY contract, effective_time
)
WHERE old_plan <> new_plan
GROUP BY ALL
