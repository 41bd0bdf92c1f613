-- Shared aggregates: the positive total_duration of each category.
coalesce(sum(total_duration) FILTER (category = 'TV' AND total_duration > 0), 0)::BIGINT AS tv_duration,
coalesce(sum(total_duration) FILTER (category = 'Movie' AND total_duration > 0), 0)::BIGINT AS movie_duration,
coalesce(sum(total_duration) FILTER (category = 'Sport' AND total_duration > 0), 0)::BIGINT AS sport_duration,
coalesce(sum(total_duration) FILTER (category = 'Child' AND total_duration > 0), 0)::BIGINT AS child_duration,
coalesce(sum(total_duration) FILTER (category = 'Relax' AND total_duration > 0), 0)::BIGINT AS relax_duration
