-- weekly promotion share: orders, share flagged as promotion, and their share of revenue per week
SELECT week_end, CAST(count(*) AS BIGINT) AS n_orders, avg(CAST(promotion_flag AS DOUBLE)) AS promotion_share,
       CAST(SUM(CASE WHEN promotion_flag = 1 THEN payment_value ELSE 0 END) / SUM(payment_value) AS DOUBLE) AS promotion_revenue_share
FROM (SELECT date + CAST((7 - isodow(date)) % 7 AS INTEGER) AS week_end, promotion_flag, payment_value FROM order_facts)
GROUP BY week_end
