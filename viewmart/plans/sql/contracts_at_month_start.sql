SELECT * FROM contract_dim
WHERE effective_time <= TIMESTAMP '2022-04-01' AND (end_time IS NULL OR end_time > TIMESTAMP '2022-04-01')
QUALIFY row_number() OVER (
    PARTITION BY contract
    ORDER BY effective_time DESC, plan_code DESC NULLS LAST, area DESC NULLS LAST, status DESC NULLS LAST,
             is_current DESC, end_time DESC NULLS LAST
) = 1
