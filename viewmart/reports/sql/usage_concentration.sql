WITH ranked AS (
    SELECT seconds,
           (10 * (row_number() OVER (ORDER BY seconds DESC, contract) - 1) // count(*) OVER () + 1)::INT AS decile
    FROM (
        SELECT contract, sum(total_duration)::BIGINT AS seconds
        FROM watch_log WHERE length(contract) > 1 AND total_duration > 0 GROUP BY contract
    )
)
SELECT decile, count(*) AS contracts, sum(seconds)::BIGINT AS watch_seconds, min(seconds) AS min_seconds,
       sum(sum(seconds)) OVER (ORDER BY decile) / sum(sum(seconds)) OVER () AS cumulative_share
FROM ranked
GROUP BY decile
