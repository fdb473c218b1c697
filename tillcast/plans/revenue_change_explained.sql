-- Each week's change per category, split into more orders and dearer orders (rounded, as the effects are differences).
WITH sums AS (SELECT week_end, category_combined, COUNT(*) AS n, CAST(SUM(payment_value) AS DOUBLE) AS v FROM weekly GROUP BY ALL),
keys AS (
  SELECT week_end, category_combined FROM sums
  UNION SELECT week_end + 7, category_combined FROM sums),
sides AS (
  SELECT k.week_end, k.category_combined, COALESCE(b.n, 0) AS n0, COALESCE(b.v, 0) AS v0, COALESCE(a.n, 0) AS n1, COALESCE(a.v, 0) AS v1
  FROM keys k LEFT JOIN sums a ON a.week_end = k.week_end AND a.category_combined = k.category_combined
  LEFT JOIN sums b ON b.week_end = k.week_end - 7 AND b.category_combined = k.category_combined
  WHERE k.week_end > (SELECT MIN(week_end) FROM sums) AND k.week_end <= (SELECT MAX(week_end) FROM sums))
SELECT week_end, category_combined, n1 AS n_orders, v1 AS payment_value, v1 - v0 AS change,
  CASE WHEN n0 > 0 AND n1 > 0 THEN (n1 - n0) * (v0 / n0 + v1 / n1) / 2 ELSE v1 - v0 END AS volume_effect,
  CASE WHEN n0 > 0 AND n1 > 0 THEN (v1 / n1 - v0 / n0) * (n0 + n1) / 2 ELSE 0 END AS value_effect
FROM sides
