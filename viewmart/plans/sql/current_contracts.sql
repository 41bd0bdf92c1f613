-- Shared step: the one current version of each contract.
SELECT * FROM contract_dim
WHERE is_current
QUALIFY row_number() OVER (
    PARTITION BY contract
    ORDER BY effective_time DESC, plan_code DESC NULLS LAST, area DESC NULLS LAST, status DESC NULLS LAST
) = 1
