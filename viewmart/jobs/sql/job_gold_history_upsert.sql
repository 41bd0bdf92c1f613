WITH records AS (
    SELECT *, 0 AS peers FROM watch_log WHERE log_date BETWEEN '2022-04-01' AND '2022-04-30'
), profiles AS (
    SELECT * EXCLUDE (sum_duration, type_of_customers) FROM ({{ gold_profiles }})
), paired AS (
    SELECT h.*,
           coalesce(h.tv_duration = p.tv_duration AND h.movie_duration = p.movie_duration
                    AND h.sport_duration = p.sport_duration AND h.child_duration = p.child_duration
                    AND h.relax_duration = p.relax_duration AND h.rfm = p.rfm
                    AND h.most_watch = p.most_watch, false) AS is_same,
           h.is_current AND p.contract IS NOT NULL AND NOT is_same AS closes
    FROM profile_history h LEFT JOIN profiles p ON h.contract = p.contract
)
SELECT * EXCLUDE (is_same, closes)
         REPLACE (is_current AND NOT closes AS is_current,
                  if(closes, TIMESTAMP '2022-05-01', end_time) AS end_time)
FROM paired
UNION ALL BY NAME
SELECT * FROM profiles WHERE contract NOT IN (SELECT contract FROM paired WHERE is_current AND is_same)
