WITH RECURSIVE links AS MATERIALIZED ({{ contract_links }}),
reached(contract, hops, nearest_origin) USING KEY (contract) AS (
    SELECT DISTINCT contract, 0, contract FROM contract_dim
    WHERE is_current AND status = 'terminated' AND length(contract) > 1
      AND contract IN (SELECT contract FROM watch_log)
    UNION ALL
    SELECT b, min(hops) + 1, min(nearest_origin)
    FROM reached JOIN links ON contract = a
    WHERE b NOT IN (SELECT contract FROM recurring.reached)
    GROUP BY b
)
SELECT * FROM reached
