WITH records AS (
    SELECT *, 0 AS peers FROM watch_log WHERE log_date BETWEEN '2022-04-01' AND '2022-04-30'
), earlier AS (
    SELECT contract, {{ rfm_segment }} AS segment
    FROM profile_history
    WHERE is_current AND rfm IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contract ORDER BY effective_time DESC, rfm DESC) = 1
)
SELECT coalesce(segment, 'none') AS old_segment, coalesce(type_of_customers, 'none') AS new_segment,
       count(*) AS contracts
FROM earlier FULL JOIN ({{ peer_scores }}) USING (contract)
GROUP BY ALL
