SELECT contract,
       sum(if(app_group = 'Demand', total_duration, 0))::BIGINT AS demand_duration,
       sum(if(app_group = 'Family', total_duration, 0))::BIGINT AS family_duration,
       sum(if(app_group = 'Leisure', total_duration, 0))::BIGINT AS leisure_duration,
       sum(if(app_group = 'Live', total_duration, 0))::BIGINT AS live_duration,
       sum(if(app_group = 'Shop', total_duration, 0))::BIGINT AS shop_duration
FROM watch_log JOIN app_catalog USING (app_name)
WHERE length(contract) > 1 AND total_duration > 0
  AND app_group IN ('Demand', 'Family', 'Leisure', 'Live', 'Shop')
GROUP BY contract
