WITH latest AS ({{ latest_updates }}),
paired AS (
    SELECT d.*, u.effective_time AS since,
           d.plan_code IS NOT DISTINCT FROM u.plan_code AND d.area IS NOT DISTINCT FROM u.area
           AND d.status IS NOT DISTINCT FROM u.status AS is_same,
           d.is_current AND since IS NOT NULL AND NOT is_same AS closes
    FROM contract_dim d LEFT JOIN latest u ON d.contract = u.contract
)
SELECT contract, plan_code, area, status, is_current AND NOT closes AS is_current, effective_time,
       if(closes, since, end_time) AS end_time
FROM paired
UNION ALL
SELECT contract, plan_code, area, status, true, effective_time, NULL FROM latest
WHERE contract NOT IN (SELECT contract FROM paired WHERE is_current AND is_same)
