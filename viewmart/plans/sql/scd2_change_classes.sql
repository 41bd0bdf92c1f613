WITH offered AS (
    SELECT * FROM contract_updates
    WHERE contract IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY contract
        ORDER BY effective_time DESC NULLS LAST, plan_code DESC NULLS LAST, area DESC NULLS LAST,
                 status DESC NULLS LAST
    ) = 1
), compared AS (
    SELECT coalesce(d.contract, u.contract) AS contract,
           concat_ws(',', if(d.plan_code IS DISTINCT FROM u.plan_code, 'plan_code', NULL),
                     if(d.area IS DISTINCT FROM u.area, 'area', NULL),
                     if(d.status IS DISTINCT FROM u.status, 'status', NULL)) AS differing,
           CASE WHEN d.contract IS NULL THEN 'new' WHEN u.contract IS NULL THEN 'deleted'
                WHEN differing <> '' THEN 'changed' ELSE 'unchanged' END AS change_kind
    FROM ({{ current_contracts }}) d FULL JOIN offered u ON d.contract = u.contract
)
SELECT contract, change_kind, if(change_kind = 'changed', differing, NULL) AS changed_columns FROM compared
