SELECT contract, plan_code, area, status, is_current AND NOT closes AS is_current, effective_time,
       if(closes, TIMESTAMP '2022-05-01', end_time) AS end_time
FROM (
    SELECT *,
           is_current AND NOT EXISTS (SELECT 1 FROM contract_updates u WHERE u.contract = d.contract) AS closes
    FROM contract_dim d
)
