-- Payments divided among all lines of their order by price, beside what the category series count.
WITH lines AS (
  SELECT l.order_id, l.order_item_id, CAST(l.price AS DOUBLE) AS price, COALESCE(t.category_combined, 'untranslated') AS category_combined
  FROM (SELECT DISTINCT * FROM purchase_lines) l
  LEFT JOIN products pr ON pr.product_id = l.product_id
  LEFT JOIN tr t ON t.product_category_name = pr.product_category_name),
parts AS (
  SELECT *, CASE WHEN SUM(price) OVER o = 0 THEN 1.0 / COUNT(*) OVER o ELSE price / SUM(price) OVER o END AS part
  FROM lines WINDOW o AS (PARTITION BY order_id)),
totals AS (
  SELECT order_id, CAST(SUM(COALESCE(payment_value, 0)) AS DOUBLE) AS paid FROM (SELECT DISTINCT * FROM purchase_payments) GROUP BY order_id),
shares AS (
  SELECT CAST(p.order_purchase_timestamp AS DATE) + CAST((7 - isodow(p.order_purchase_timestamp)) % 7 AS INTEGER) AS week_end,
         s.category_combined, s.order_id, s.part * t.paid AS credit
  FROM parts s JOIN totals t USING (order_id) JOIN p USING (order_id)),
counted AS (SELECT week_end, category_combined, CAST(SUM(payment_value) AS DOUBLE) AS v FROM weekly GROUP BY ALL)
SELECT s.week_end, s.category_combined, COUNT(DISTINCT s.order_id) AS n_orders, SUM(s.credit) AS attributed, COALESCE(ANY_VALUE(c.v), 0) AS counted
FROM shares s LEFT JOIN counted c ON c.week_end = s.week_end AND c.category_combined = s.category_combined
GROUP BY s.week_end, s.category_combined
