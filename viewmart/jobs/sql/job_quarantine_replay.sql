WITH mended AS (
    SELECT *,
           CASE WHEN regexp_full_match(duration_text, '-?[0-9]+|"[0-9]+s?"')
                THEN try_cast(trim(duration_text, '"s') AS BIGINT)
                WHEN json_type(doc, '$._source.TotalDuration') = 'DOUBLE'
                THEN try_cast(trunc(try_cast(duration_text AS DOUBLE)) AS BIGINT) END AS seconds
    FROM ({{ checked_lines }})
    WHERE NOT is_blank AND NOT (fits AND file_date IS NOT NULL)
), records AS (
    SELECT line_id,
           json_extract_string(doc, '$._id') AS log_id,
           file_date AS log_date,
           json_extract_string(doc, '$._index') AS log_index,
           json_extract_string(doc, '$._type') AS log_type,
           CASE WHEN regexp_full_match(score_text, '-?[0-9]+') THEN try_cast(score_text AS BIGINT) END AS score,
           json_extract_string(doc, '$._source.Contract') AS contract,
           json_extract_string(doc, '$._source.Mac') AS mac,
           seconds AS total_duration,
           json_extract_string(doc, '$._source.AppName') AS app_name
    FROM mended
    WHERE is_object AND file_date IS NOT NULL AND (duration_text = 'null' OR seconds IS NOT NULL)
      AND coalesce(json_type(doc, '$._source'), 'NULL') IN ('NULL', 'OBJECT')
)
SELECT mended.line_id, records.line_id IS NOT NULL AS recovered, records.* EXCLUDE (line_id)
FROM mended LEFT JOIN records ON records.line_id = mended.line_id
