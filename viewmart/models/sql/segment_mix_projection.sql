WITH RECURSIVE segments(segment) AS (
    VALUES ('lost customers'), ('potential loyalist'), ('loyal customers'), ('champions')
), moves AS (
    SELECT segment, lead(segment) OVER (PARTITION BY contract ORDER BY effective_time) AS target
    FROM (
        SELECT *, {{ rfm_segment }} AS segment
        FROM (SELECT contract, effective_time, max(rfm) AS rfm FROM profile_history GROUP BY ALL)
        WHERE rfm IS NOT NULL
    )
), chances AS (
    SELECT segment, target, count(*) / sum(count(*)) OVER (PARTITION BY segment) AS chance
    FROM moves WHERE target IS NOT NULL GROUP BY segment, target
), mix(step_no, segment, share) AS (
    SELECT 0, segment, count(*) / sum(count(*)) OVER () FROM moves WHERE target IS NULL GROUP BY segment
    UNION ALL
    SELECT step_no + 1, coalesce(target, segment), sum(share * coalesce(chance, 1))
    FROM mix LEFT JOIN chances USING (segment) WHERE step_no < 12 GROUP BY 1, 2
)
SELECT step_no::INT AS step_no, segment AS type_of_customers, coalesce(share, 0) AS share
FROM (SELECT segment, unnest(range(13)) AS step_no FROM segments) LEFT JOIN mix USING (step_no, segment)
WHERE EXISTS (SELECT 1 FROM moves)
