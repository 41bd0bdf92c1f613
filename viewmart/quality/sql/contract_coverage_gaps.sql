SELECT contract,
       if(contract IN (SELECT contract FROM contract_dim), 'closed', 'unknown') AS gap_kind,
       count(*) AS row_count, max(log_date) AS last_date
FROM watch_log
WHERE length(contract) > 1 AND contract NOT IN (SELECT contract FROM contract_dim WHERE is_current)
GROUP BY contract
UNION
SELECT contract, 'dormant', 0, NULL
FROM contract_dim d
WHERE length(contract) > 1 AND is_current
  AND NOT EXISTS (SELECT 1 FROM watch_log w WHERE w.contract = d.contract)
