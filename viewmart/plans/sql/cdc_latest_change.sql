SELECT device_id, lsn, changed_at, op = 'd' AS is_deleted, unnest(if(op = 'd', NULL, new_row)), change_count
FROM (
    SELECT *, count(DISTINCT lsn) OVER (PARTITION BY device_id) AS change_count
    FROM device_changes
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY lsn DESC) = 1
)
