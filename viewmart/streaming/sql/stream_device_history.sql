WITH states AS (
    SELECT device_id, NULL::BIGINT AS lsn, TIMESTAMP '2022-04-01' AS since, false AS is_deleted,
           [mac, contract, model, firmware] AS box
    FROM devices
    UNION
    SELECT device_id, lsn, changed_at, op = 'd',
           if(op = 'd', [], [new_row.mac, new_row.contract, new_row.model, new_row.firmware])
    FROM device_changes
), starts AS (
    SELECT * FROM states
    QUALIFY box IS DISTINCT FROM lag(box) OVER (PARTITION BY device_id ORDER BY lsn NULLS FIRST)
), versions AS (
    SELECT *, lead(since) OVER (PARTITION BY device_id ORDER BY lsn NULLS FIRST) AS end_time FROM starts
)
SELECT device_id, lsn AS start_lsn, box[1] AS mac, box[2] AS contract, box[3] AS model, box[4] AS firmware,
       end_time IS NULL AS is_current, since AS effective_time, end_time
FROM versions
WHERE NOT is_deleted
