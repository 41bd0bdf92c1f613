-- Shared step: peer_scores over the whole log.
WITH records AS (SELECT *, 0 AS peers FROM watch_log)
SELECT *,
       (DATE '2022-05-01' - last_date)::INT AS recency,
       round(active_days / 30 * 100, 2) AS frequency
FROM ({{ peer_scores }})
