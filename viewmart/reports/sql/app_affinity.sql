WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY app_name) AS users
    FROM (
        SELECT DISTINCT contract, app_name FROM watch_log JOIN app_catalog USING (app_name)
        WHERE length(contract) > 1 AND total_duration > 0
    )
), pairs AS (
    SELECT a.app_name AS app_a, b.app_name AS app_b, a.users AS users_a, b.users AS users_b,
           count(*) AS users_both
    FROM uses a JOIN uses b ON a.contract = b.contract AND a.app_name < b.app_name
    GROUP BY ALL
)
SELECT *, users_both / (users_a + users_b - users_both) AS jaccard,
       users_both * (SELECT count(DISTINCT contract) FROM uses) / (users_a * users_b) AS lift
FROM pairs
