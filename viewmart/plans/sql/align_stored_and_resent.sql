WITH kept AS (
    SELECT contract, log_date, coalesce(sum(total_duration), 0)::BIGINT AS stored_duration
    FROM watch_log GROUP BY ALL
), resent AS (
    SELECT contract, log_date, coalesce(sum(total_duration), 0)::BIGINT AS resent_duration
    FROM ({{ resent_records }}) GROUP BY ALL
)
SELECT * FROM kept FULL JOIN resent USING (contract, log_date)
WHERE contract IS NOT NULL AND log_date IS NOT NULL
ORDER BY contract, log_date
