WITH register AS (
    SELECT device_id, mac, model, firmware FROM devices
    WHERE device_id NOT IN (SELECT device_id FROM device_changes)
    UNION
    SELECT device_id, new_row.mac, new_row.model, new_row.firmware FROM device_changes
    WHERE op <> 'd' AND lsn IN (SELECT max(lsn) FROM device_changes GROUP BY device_id)
), boxes AS (
    SELECT {{ box_address }} AS address, model, firmware FROM register
    WHERE address NOT IN ('', '000000000000')
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY device_id DESC) = 1
)
SELECT model, firmware, count(DISTINCT address) AS boxes, count(*) AS row_count,
       count(*) FILTER (total_duration < 0 OR total_duration > 86400) AS faulty_rows,
       faulty_rows / row_count AS fault_rate
FROM (SELECT {{ box_address }} AS address, total_duration FROM watch_log) JOIN boxes USING (address)
GROUP BY model, firmware
