WITH RECURSIVE links AS MATERIALIZED ({{ contract_links }}), totals AS (
    SELECT contract, sum(greatest(total_duration, 0)) AS seconds
    FROM watch_log WHERE length(contract) > 1 GROUP BY contract
), reached(contract, origin) AS (
    SELECT contract, contract FROM totals
    UNION
    SELECT b, origin FROM reached JOIN links ON contract = a WHERE origin < b
)
SELECT contract, household, count(*) OVER members AS household_size,
       (sum(seconds) OVER members)::BIGINT AS household_seconds
FROM (SELECT contract, min(origin) AS household FROM reached GROUP BY contract) JOIN totals USING (contract)
WINDOW members AS (PARTITION BY household)
