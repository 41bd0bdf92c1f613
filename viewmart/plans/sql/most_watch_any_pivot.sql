SELECT 'catalog' AS pivot_name, contract, NULL::TIMESTAMP AS effective_time,
       CASE top WHEN shop_duration THEN 'shop' WHEN live_duration THEN 'live' WHEN leisure_duration THEN 'leisure'
                WHEN family_duration THEN 'family' WHEN demand_duration THEN 'demand' END AS most_watch,
       top AS top_duration
FROM (
    SELECT *, greatest(demand_duration, family_duration, leisure_duration, live_duration, shop_duration) AS top
    FROM ({{ pivot_by_catalog }})
)
UNION ALL
SELECT 'history', contract, effective_time,
       CASE top WHEN tv_duration THEN 'tv' WHEN sport_duration THEN 'sport' WHEN relax_duration THEN 'relax'
                WHEN movie_duration THEN 'movie' WHEN child_duration THEN 'child' END,
       top
FROM (
    SELECT *, greatest(tv_duration, movie_duration, sport_duration, child_duration, relax_duration) AS top
    FROM profile_history
)
