-- Shared expression: the category of app_name.
CASE WHEN app_name IN ('CHANNEL', 'KPLUS') THEN 'TV'
     WHEN app_name IN ('VOD', 'FIMS', 'BHD') THEN 'Movie'
     WHEN app_name = 'SPORT' THEN 'Sport'
     WHEN app_name = 'CHILD' THEN 'Child'
     WHEN app_name = 'RELAX' THEN 'Relax' END
