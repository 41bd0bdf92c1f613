SELECT * EXCLUDE (is_resent),
       count(*) FILTER (NOT is_resent) AS stored_copies,
       count(*) FILTER (is_resent) AS resent_copies
FROM (
    SELECT *, false AS is_resent FROM watch_log
    UNION ALL
    SELECT * EXCLUDE (resend_id), true FROM ({{ resent_records }})
)
GROUP BY ALL
