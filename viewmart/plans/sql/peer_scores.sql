-- Shared step: RFM measures, code and segment of the contracts in `records`, ranked within their `peers`.
SELECT *, {{ rfm_segment }} AS type_of_customers
FROM (
    SELECT peers, contract, last_date, active_days, monetary,
           (111 + 100 * ((3 * r > others)::INT + (3 * r > 2 * others)::INT)
                + 10 * ((3 * f > others)::INT + (3 * f > 2 * others)::INT)
                + (3 * m > others)::INT + (3 * m > 2 * others)::INT)::BIGINT AS rfm
    FROM (
        SELECT *,
               count(*) OVER (PARTITION BY peers) - 1 AS others,
               rank() OVER (PARTITION BY peers ORDER BY last_date DESC) - 1 AS r,
               rank() OVER (PARTITION BY peers ORDER BY active_days) - 1 AS f,
               rank() OVER (PARTITION BY peers ORDER BY monetary) - 1 AS m
        FROM (
            SELECT peers, contract, max(log_date) AS last_date, count(DISTINCT log_date) AS active_days,
                   coalesce(sum(total_duration), 0)::BIGINT AS monetary
            FROM records
            WHERE length(contract) > 1 AND log_date IS NOT NULL
            GROUP BY peers, contract
        )
    )
)
