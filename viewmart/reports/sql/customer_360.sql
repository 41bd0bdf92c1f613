WITH tenure AS (
    SELECT contract, min(effective_time) AS customer_since FROM contract_dim GROUP BY contract
), held AS (
    SELECT contract, count(*) AS n FROM devices GROUP BY contract
), viewing AS (
    SELECT contract, count(DISTINCT log_date) AS days, max(log_date) AS last_date,
           sum(total_duration)::BIGINT AS seconds
    FROM ({{ views }}) WHERE log_date BETWEEN '2022-04-01' AND '2022-04-30' GROUP BY contract
), earlier AS (
    SELECT contract,
           coalesce(tv_duration, 0) + coalesce(movie_duration, 0) + coalesce(sport_duration, 0)
           + coalesce(child_duration, 0) + coalesce(relax_duration, 0) AS previous_seconds
    FROM profile_history
    QUALIFY row_number() OVER (PARTITION BY contract ORDER BY effective_time DESC, previous_seconds DESC) = 1
)
SELECT contract, plan_code, area, status, customer_since, coalesce(n, 0) AS boxes,
       coalesce(days, 0) AS active_days, last_date, coalesce(seconds, 0) AS watch_seconds, previous_seconds,
       watch_seconds - previous_seconds AS change_seconds
FROM ({{ current_contracts }})
JOIN tenure USING (contract)
LEFT JOIN held USING (contract)
LEFT JOIN viewing USING (contract)
LEFT JOIN earlier USING (contract)
