-- Shared expression: the date in file_path.
try_strptime(regexp_extract(file_path, '[0-9]{8}'), '%Y%m%d')::DATE
