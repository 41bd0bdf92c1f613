WITH old AS (
    SELECT contract, {{ category_sums }} FROM ({{ views }}) GROUP BY contract
), new AS (
    SELECT contract, {{ category_sums }}
    FROM (SELECT *, {{ app_category }} AS category FROM ({{ corrected_records }}))
    WHERE length(contract) > 1 AND total_duration > 0 AND category IS NOT NULL
    GROUP BY contract
)
SELECT coalesce(o.contract, n.contract) AS contract,
       CASE WHEN o.contract IS NULL THEN 'inserted' WHEN n.contract IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_kind,
       n.* EXCLUDE (contract)
FROM old o FULL JOIN new n ON o.contract = n.contract
WHERE o IS DISTINCT FROM n
