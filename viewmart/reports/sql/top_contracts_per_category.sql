SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY watch_seconds DESC, contract))::INT AS place,
       contract, watch_seconds,
       watch_seconds / sum(watch_seconds) OVER (PARTITION BY category) AS category_share
FROM (SELECT category, contract, sum(total_duration)::BIGINT AS watch_seconds FROM ({{ views }}) GROUP BY ALL)
QUALIFY place <= 100
