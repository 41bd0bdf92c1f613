SELECT model, firmware, count(*) AS boxes, count(*) - count(contract) AS in_stock, count(DISTINCT contract) AS contracts
FROM (
    SELECT model, firmware, contract FROM devices WHERE device_id NOT IN (SELECT device_id FROM device_changes)
    UNION ALL
    SELECT new_row.model, new_row.firmware, new_row.contract
    FROM (SELECT * FROM device_changes QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY lsn DESC) = 1)
    WHERE op <> 'd'
)
GROUP BY model, firmware
