WITH days AS (
    SELECT DATE '2022-04-01' + n::INT AS log_date, strftime(log_date, '%Y%m%d.json') AS expected_path
    FROM range(30) t(n)
)
SELECT log_date, expected_path,
       count(*) FILTER (file_path = expected_path) AS lines_in_place,
       count(*) FILTER (file_path <> expected_path) AS lines_elsewhere,
       CASE WHEN lines_in_place > 0 THEN 'present' WHEN lines_elsewhere > 0 THEN 'elsewhere'
            ELSE 'missing' END AS delivery
FROM days LEFT JOIN log_lines ON log_date = {{ file_date }}
GROUP BY log_date, expected_path
