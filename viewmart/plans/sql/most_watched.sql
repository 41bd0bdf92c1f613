-- Shared expression: the largest of the duration columns, null if all are 0.
CASE greatest(tv_duration, movie_duration, sport_duration, child_duration, relax_duration)
     WHEN 0 THEN NULL
     WHEN tv_duration THEN 'TV'
     WHEN sport_duration THEN 'Sport'
     WHEN relax_duration THEN 'Relax'
     WHEN movie_duration THEN 'Movie'
     ELSE 'Child' END
