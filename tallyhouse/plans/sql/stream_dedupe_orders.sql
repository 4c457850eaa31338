SELECT order_id, seq, customer_id, status FROM dedupe_keep_first WHERE order_id IS NOT NULL
