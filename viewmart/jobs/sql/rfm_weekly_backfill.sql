WITH records AS (
    SELECT * FROM watch_log
    JOIN unnest(['2022-04-10', '2022-04-17', '2022-04-24', '2022-05-01']::DATE[]) reports(peers)
      ON peers - log_date BETWEEN 1 AND 30
)
SELECT peers AS reported_date, contract, rfm, type_of_customers FROM ({{ peer_scores }})
