WITH fields AS (
    SELECT file_date,
           unnest(list_distinct(list_concat(
               json_keys(doc),
               list_transform(coalesce(json_keys(doc, '$._source'), []), lambda name: '_source.' || name)
           ))) AS field_name
    FROM ({{ checked_lines }})
    WHERE is_object
)
SELECT field_name, count(*) AS line_count, min(file_date) AS first_date, max(file_date) AS last_date,
       field_name IN ('_index', '_type', '_id', '_score', '_source', '_source.Contract', '_source.Mac',
                      '_source.TotalDuration', '_source.AppName') AS in_schema
FROM fields
GROUP BY field_name
