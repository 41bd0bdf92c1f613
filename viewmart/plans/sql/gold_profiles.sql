-- Shared step: the gold profiles of the contracts in `records`.
SELECT t.*,
       tv_duration + movie_duration + sport_duration + child_duration + relax_duration AS sum_duration,
       {{ most_watched }} AS most_watch, rfm, type_of_customers,
       true AS is_current, TIMESTAMP '2022-05-01' AS effective_time, NULL::TIMESTAMP AS end_time
FROM (
    SELECT contract, {{ category_sums }}
    FROM (SELECT *, {{ app_category }} AS category FROM records)
    GROUP BY contract
) t
JOIN ({{ peer_scores }}) USING (contract)
WHERE sum_duration > 0
