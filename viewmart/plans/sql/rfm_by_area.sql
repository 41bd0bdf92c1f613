WITH records AS (
    SELECT w.*, area AS peers FROM watch_log w LEFT JOIN ({{ current_contracts }}) USING (contract)
)
SELECT contract, peers AS area, rfm, type_of_customers FROM ({{ peer_scores }})
