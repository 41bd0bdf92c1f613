SELECT (row_number() OVER (ORDER BY rfm, contract))::INT AS row_no, contract, rfm::VARCHAR AS rfm,
       DATE '2022-05-01' AS reported_date
FROM ({{ contract_scores }})
QUALIFY row_no <= 100
