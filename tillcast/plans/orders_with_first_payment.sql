-- orders with first payment
SELECT p.order_id, p.customer_id, p.order_status, p.order_purchase_timestamp, pay.payment_sequential,
       pay.payment_type, pay.payment_value
FROM p LEFT JOIN pay ON pay.order_id = p.order_id
