WITH payloads AS (
    SELECT batch_id, CASE WHEN json_valid(payload) THEN payload END AS doc FROM order_batches
), entries AS (
    SELECT batch_id, unnest(json_keys(doc)) AS order_no, unnest(json_extract(doc, '$.*')) AS amount,
           generate_subscripts(json_keys(doc), 1) AS place
    FROM payloads WHERE json_type(doc) = 'OBJECT'
), totals AS (
    SELECT batch_id,
           bool_and(coalesce(json_type(amount), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) AS all_amounts,
           count(try_cast(amount::VARCHAR AS DOUBLE)) AS orders,
           sum(try_cast(amount::VARCHAR AS DOUBLE) ORDER BY order_no) AS total
    FROM (SELECT * FROM entries QUALIFY place = max(place) OVER (PARTITION BY batch_id, order_no))
    GROUP BY batch_id
)
SELECT batch_id,
       coalesce(json_type(doc) = 'OBJECT', false) AND coalesce(all_amounts, true) AS is_valid,
       if(is_valid, coalesce(orders, 0), NULL) AS order_count,
       if(is_valid, coalesce(total, 0), NULL) AS total_order_value
FROM payloads LEFT JOIN totals USING (batch_id)
