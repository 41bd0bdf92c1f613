WITH hits AS (
    SELECT d, u FROM contract_dim d JOIN contract_updates u ON d.contract = u.contract
    WHERE d.is_current OR d.plan_code <> u.plan_code OR d.area <> u.area OR d.status <> u.status
)
SELECT 'new' AS change_kind, contract, plan_code, area, status, true AS is_current, effective_time,
       NULL::TIMESTAMP AS end_time
FROM contract_updates u WHERE NOT EXISTS (SELECT 1 FROM contract_dim d WHERE d.contract = u.contract)
UNION
SELECT 'open', u.contract, u.plan_code, u.area, u.status, true, u.effective_time, NULL FROM hits
UNION
SELECT 'close', d.contract, d.plan_code, d.area, d.status, false, d.effective_time, u.effective_time FROM hits
