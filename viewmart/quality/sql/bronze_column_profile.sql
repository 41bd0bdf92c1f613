WITH summary AS (
    SELECT {
        'row_count': count(*),
        'null_count': count(*) - count(COLUMNS(*)),
        'distinct_count': count(DISTINCT COLUMNS(*)),
        'min_value': min(COLUMNS(*))::VARCHAR,
        'max_value': max(COLUMNS(*))::VARCHAR
    } AS "\0"
    FROM watch_log
)
SELECT column_name, unnest(figures) FROM (UNPIVOT summary ON COLUMNS(*) INTO NAME column_name VALUE figures)
