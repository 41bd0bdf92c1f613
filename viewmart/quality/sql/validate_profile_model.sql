WITH checked AS (
    SELECT * EXCLUDE (end_time) FROM profile_history WHERE is_current
), rules AS (
    SELECT 'not_null' AS rule_name, column_name, violations
    FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM checked)
        ON COLUMNS(*) INTO NAME column_name VALUE violations
    )
    UNION ALL
    SELECT 'unique', 'contract', count(*)
    FROM (SELECT contract FROM checked QUALIFY count(*) OVER (PARTITION BY contract) > 1)
)
SELECT rule_name, column_name, (SELECT count(*) FROM checked) AS rows_checked, violations,
       violations = 0 AS passed
FROM rules
