WITH paired AS (
    SELECT *,
           lead(effective_time) OVER (PARTITION BY contract ORDER BY effective_time, end_time NULLS LAST) AS next_start
    FROM contract_dim
), faults AS (
    SELECT contract,
           (NOT bool_or(is_current))::BIGINT AS no_current,
           nullif(count(*) FILTER (is_current), 1) AS many_current,
           count(*) FILTER (is_current = (end_time IS NOT NULL)) AS flag_mismatch,
           count(*) FILTER (end_time < effective_time) AS reversed,
           count(next_start) FILTER (end_time IS NULL OR end_time > next_start) AS overlap,
           count(*) FILTER (end_time < next_start) AS gap
    FROM paired
    GROUP BY contract
)
SELECT * FROM (UNPIVOT faults ON COLUMNS(* EXCLUDE (contract)) INTO NAME fault VALUE occurrences)
WHERE occurrences > 0
