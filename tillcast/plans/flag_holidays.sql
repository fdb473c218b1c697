-- flag holidays
SELECT CAST(order_purchase_timestamp AS DATE) AS date,
       CAST(order_purchase_timestamp AS DATE) IN (SELECT date FROM hol WHERE date IS NOT NULL) AS is_holiday,
       CAST(count(DISTINCT order_id) AS BIGINT) AS n_purchases
FROM purchases GROUP BY 1
