SELECT * FROM devices WHERE device_id NOT IN (SELECT device_id FROM device_changes)
UNION ALL
SELECT device_id, new_row.mac, new_row.contract, new_row.model, new_row.firmware
FROM (SELECT * FROM device_changes QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY lsn DESC) = 1)
WHERE op <> 'd'
