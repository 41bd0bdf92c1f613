SELECT grouping(area, plan_code, category)::INT AS rolled_up, area, plan_code, category,
       count(*) AS view_count, count(DISTINCT contract) AS contracts,
       sum(total_duration)::BIGINT AS watch_seconds
FROM ({{ views }}) LEFT JOIN ({{ current_contracts }}) USING (contract)
GROUP BY CUBE (area, plan_code, category)
HAVING count(*) > 0
