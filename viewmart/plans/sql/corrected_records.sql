-- Shared step: bronze with the newest resend of each id merged in.
WITH newest AS (
    SELECT * EXCLUDE (resend_id) FROM ({{ resent_records }})
    WHERE log_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY resend_id DESC) = 1
)
SELECT * FROM watch_log w WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.log_id = w.log_id)
UNION ALL
SELECT n.* FROM newest n LEFT JOIN watch_log w ON n.log_id = w.log_id
