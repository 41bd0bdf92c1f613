SELECT * FROM (
    SELECT log_id, log_date, contract, mac, total_duration,
           (SELECT max(d.status) FROM contract_dim d
            WHERE d.contract = w.contract AND d.status IN ('suspended', 'terminated')
              AND effective_time <= log_date AND (end_time IS NULL OR end_time > log_date)) AS status
    FROM watch_log w
    WHERE total_duration > 0
)
WHERE status IS NOT NULL
