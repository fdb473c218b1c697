-- preview order facts
SELECT CAST(row_number() OVER (ORDER BY order_purchase_timestamp, order_id) AS INTEGER) AS rank, *
FROM order_facts ORDER BY order_purchase_timestamp, order_id LIMIT 10
