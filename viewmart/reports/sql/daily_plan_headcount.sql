SELECT snapshot_date, plan_code, count(DISTINCT contract) AS contracts
FROM (SELECT DATE '2022-04-01' + n::INT AS snapshot_date FROM range(30) t(n))
JOIN contract_dim ON effective_time <= snapshot_date AND (end_time IS NULL OR end_time > snapshot_date)
WHERE status = 'active'
GROUP BY ALL
