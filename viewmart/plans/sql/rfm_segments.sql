SELECT contract, recency, frequency, monetary, rfm, type_of_customers FROM ({{ contract_scores }})
