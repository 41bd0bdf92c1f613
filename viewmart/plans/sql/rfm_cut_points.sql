WITH scores AS ({{ contract_scores }})
SELECT measure, count(*) AS contracts,
       quantile_cont(value, 1 / 3) AS lower_cut, quantile_cont(value, 2 / 3) AS upper_cut
FROM (
    SELECT 'recency' AS measure, recency::DOUBLE AS value FROM scores
    UNION ALL SELECT 'frequency', frequency FROM scores
    UNION ALL SELECT 'monetary', monetary FROM scores
)
GROUP BY measure
