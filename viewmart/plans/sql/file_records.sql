-- Shared step: the bronze rows in the log files, with their file.
SELECT json_extract_string(doc, '$._id') AS log_id,
       file_date AS log_date,
       json_extract_string(doc, '$._index') AS log_index,
       json_extract_string(doc, '$._type') AS log_type,
       try_cast(score_text AS BIGINT) AS score,
       json_extract_string(doc, '$._source.Contract') AS contract,
       json_extract_string(doc, '$._source.Mac') AS mac,
       try_cast(duration_text AS BIGINT) AS total_duration,
       json_extract_string(doc, '$._source.AppName') AS app_name,
       file_path
FROM ({{ checked_lines }})
WHERE fits AND file_date IS NOT NULL
