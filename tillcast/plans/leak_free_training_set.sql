-- Samples whose revenue is scaled by bounds from before the category's first test sample.
WITH first_test AS (SELECT category_combined, MIN(date) AS day FROM sample_split WHERE split = 'test' GROUP BY category_combined),
bounds AS (
  SELECT category_combined, MIN(payment_value) AS lo, MAX(payment_value) AS hi
  FROM top_panel JOIN first_test USING (category_combined) WHERE date < day GROUP BY category_combined)
SELECT s.category_combined, s.date, s.split, s.x,
  CASE WHEN b.hi = b.lo THEN d.payment_value - b.lo ELSE (d.payment_value - b.lo) / (b.hi - b.lo) END AS y, b.lo, b.hi
FROM sample_split s JOIN top_panel d ON d.category_combined = s.category_combined AND d.date = s.date
JOIN bounds b ON b.category_combined = s.category_combined
