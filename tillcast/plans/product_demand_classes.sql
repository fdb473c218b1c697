-- Products by how often and how evenly they sell.
WITH sums AS (
  SELECT w.week_end, c.product_id, SUM(c.payment_value) AS v FROM complete c JOIN weekly w USING (order_id) GROUP BY ALL),
active AS (
  SELECT product_id, date_diff('day', MIN(week_end), (SELECT MAX(week_end) FROM sums)) // 7 + 1 AS n_weeks, COUNT(*) AS n_active,
         CAST(SUM(v) AS DOUBLE) AS revenue, var_pop(CAST(v AS DOUBLE)) / avg(CAST(v AS DOUBLE)) ** 2 AS variation
  FROM sums WHERE week_end >= DATE '2017-01-01' AND v > 0 GROUP BY product_id)
SELECT product_id, n_weeks, n_active, revenue, n_weeks / n_active AS mean_gap, variation,
  CASE WHEN n_active = 1 THEN 'rare' WHEN n_weeks / n_active < 1.32 AND variation < 0.49 THEN 'smooth'
       WHEN n_weeks / n_active < 1.32 THEN 'erratic' WHEN variation < 0.49 THEN 'intermittent' ELSE 'lumpy' END AS demand_class
FROM active
