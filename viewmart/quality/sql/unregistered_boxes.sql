WITH registered AS (
    SELECT {{ box_address }} AS address
    FROM (SELECT mac FROM devices UNION SELECT new_row.mac FROM device_changes)
    WHERE mac IS NOT NULL
)
SELECT address AS mac, count(*) AS row_count,
       count(DISTINCT contract) FILTER (length(contract) > 1) AS contracts,
       min(log_date) AS first_date, max(log_date) AS last_date
FROM (SELECT contract, log_date, {{ box_address }} AS address FROM watch_log)
WHERE address NOT IN ('', '000000000000') AND address NOT IN (SELECT address FROM registered)
GROUP BY address
