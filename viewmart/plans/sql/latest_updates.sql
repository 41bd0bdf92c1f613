-- Shared step: the one applicable update of each contract.
SELECT * FROM contract_updates
WHERE contract IS NOT NULL AND effective_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY contract
    ORDER BY effective_time DESC, plan_code DESC NULLS LAST, area DESC NULLS LAST, status DESC NULLS LAST
) = 1
