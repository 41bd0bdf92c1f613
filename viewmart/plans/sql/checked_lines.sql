-- Shared step: every log line with its date and whether it is blank, an object, and fits the log schema.
SELECT *,
       {{ file_date }} AS file_date,
       regexp_full_match(raw_line, '[ \t]*') AS is_blank,
       coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
       is_object
       AND coalesce(json_type(doc, '$._source'), 'NULL') IN ('NULL', 'OBJECT')
       AND (score_text = 'null' OR (regexp_full_match(score_text, '-?[0-9]+')
                                    AND try_cast(score_text AS BIGINT) IS NOT NULL))
       AND (duration_text = 'null' OR (regexp_full_match(duration_text, '-?[0-9]+')
                                       AND try_cast(duration_text AS BIGINT) IS NOT NULL)) AS fits
FROM (
    SELECT *,
           CASE WHEN json_valid(raw_line) THEN raw_line END AS doc,
           coalesce(json_extract(doc, '$._score')::VARCHAR, 'null') AS score_text,
           coalesce(json_extract(doc, '$._source.TotalDuration')::VARCHAR, 'null') AS duration_text
    FROM log_lines
)
