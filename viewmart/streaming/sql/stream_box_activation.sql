WITH registrations AS (
    SELECT DISTINCT lsn, device_id, changed_at::DATE AS since, {{ box_address }} AS address
    FROM (SELECT *, new_row.mac AS mac FROM device_changes WHERE op = 'c')
)
SELECT lsn, device_id, min(log_date) AS first_view_date, count(*) AS row_count,
       sum(total_duration)::BIGINT AS watch_seconds
FROM registrations JOIN (SELECT *, {{ box_address }} AS address FROM watch_log) USING (address)
WHERE address NOT IN ('', '000000000000') AND total_duration > 0 AND log_date - since BETWEEN 0 AND 6
GROUP BY lsn, device_id
