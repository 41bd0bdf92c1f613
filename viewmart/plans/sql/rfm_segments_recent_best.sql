SELECT contract, default_rfm, rfm, {{ rfm_segment }} AS type_of_customers,
       type_of_customers <> default_segment AS segment_changed
FROM (
    SELECT contract, s.rfm AS default_rfm, type_of_customers AS default_segment,
           (4 - s.rfm // 100) * 100 + s.rfm % 100 AS rfm
    FROM ({{ contract_scores }}) s
)
