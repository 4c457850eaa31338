SELECT customer_id, name, province, email,
       (SELECT first(seq ORDER BY batch_date DESC, seq) FROM typed_customers c
        WHERE c.customer_id = d.customer_id) AS source_seq
FROM upsert_customer_dimension d
