WITH shares AS (
    SELECT contract, category, sum(total_duration) AS seconds,
           sum(total_duration) / sum(sum(total_duration)) OVER (PARTITION BY contract) AS part
    FROM ({{ views }})
    GROUP BY contract, category
)
SELECT contract, string_agg(category, '-' ORDER BY seconds DESC, category DESC) AS taste,
       count(*)::INT AS category_count, max(part) AS top_share, sum(part * part) AS concentration
FROM shares
GROUP BY contract
