WITH spelt AS (
    SELECT *, translate(trim(contract, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS spelling
    FROM (
        SELECT 'contract_dim' AS table_name, contract, is_current, status FROM contract_dim
        UNION ALL SELECT 'watch_log', contract, false, NULL FROM watch_log
        UNION ALL SELECT 'profile_history', contract, false, NULL FROM profile_history
        UNION ALL SELECT 'devices', contract, false, NULL FROM devices
    )
), listed AS (
    SELECT spelling, true AS is_listed FROM spelt WHERE is_current
    GROUP BY spelling HAVING bool_and(status IS NOT DISTINCT FROM 'terminated')
)
SELECT table_name,
       count(is_current) AS rows_before,
       count(is_listed) AS rows_erased,
       count(is_current) - if(table_name = 'devices', 0, count(is_listed)) AS rows_after,
       count(DISTINCT spelt.spelling) FILTER (is_listed IS NULL) AS contracts_after
FROM (VALUES ('watch_log'), ('contract_dim'), ('profile_history'), ('devices')) AS names (table_name)
LEFT JOIN spelt USING (table_name)
LEFT JOIN listed ON listed.spelling = spelt.spelling
GROUP BY table_name
