SELECT rfm, {{ rfm_segment }} AS type_of_customers, count(contract) AS contracts,
       coalesce(sum(monetary), 0)::BIGINT AS monetary_sum
FROM range(111, 334) codes(rfm)
LEFT JOIN (SELECT contract, rfm, monetary FROM ({{ contract_scores }})) USING (rfm)
WHERE regexp_full_match(rfm::VARCHAR, '[123]{3}')
GROUP BY rfm
