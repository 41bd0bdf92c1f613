-- Shared step: the resends as bronze rows, with their resend_id.
SELECT _id AS log_id, {{ file_date }} AS log_date, _index AS log_index, _type AS log_type, _score AS score,
       _source.Contract AS contract, _source.Mac AS mac, _source.TotalDuration AS total_duration,
       _source.AppName AS app_name, resend_id
FROM log_resends
