SELECT file_path, file_date, count(*) AS line_count,
       count(*) FILTER (fits) AS good_lines,
       count(*) FILTER (is_blank) AS blank_lines,
       count(*) FILTER (NOT fits AND NOT is_blank) AS bad_lines,
       sum(strlen(raw_line) + 1)::BIGINT AS byte_count
FROM ({{ checked_lines }})
GROUP BY file_path, file_date
