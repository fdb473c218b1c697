-- Every distinct payment under the first cause that holds.
SELECT CAST(j.order_purchase_timestamp AS DATE) + CAST((7 - isodow(j.order_purchase_timestamp)) % 7 AS INTEGER) AS week_end,
  CASE WHEN j.order_id IS NULL THEN 'unknown_order'
       WHEN j.order_item_id IS NULL THEN 'no_item'
       WHEN j.category_combined IS NULL THEN 'untranslated'
       WHEN j.order_id NOT IN (SELECT order_id FROM complete) THEN 'incomplete'
       WHEN d.payment_sequential <> j.payment_sequential THEN 'later_payment'
       ELSE 'counted' END AS cause,
  COUNT(*) AS n_payments, CAST(SUM(COALESCE(d.payment_value, 0)) AS DECIMAL(22, 2)) AS amount
FROM (SELECT DISTINCT * FROM purchase_payments) d LEFT JOIN joined j ON j.order_id = d.order_id
GROUP BY ALL
