SELECT line_id, file_path, raw_line,
       CASE WHEN NOT is_object THEN 'not_json_object' WHEN NOT fits THEN 'wrong_type'
            WHEN file_date IS NULL THEN 'no_date' END AS reason
FROM ({{ checked_lines }})
WHERE NOT is_blank AND reason IS NOT NULL
