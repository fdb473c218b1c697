-- weekly revenue by category
WITH s AS (SELECT category_combined, week_end, SUM(payment_value) AS v FROM weekly GROUP BY 1, 2),
g AS (SELECT category_combined, CAST(unnest(generate_series(CAST(MIN(week_end) AS TIMESTAMP), CAST(MAX(week_end) AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS week_end
      FROM s GROUP BY category_combined)
SELECT g.category_combined, g.week_end, CAST(COALESCE(s.v, 0) AS DOUBLE) AS payment_value
FROM g LEFT JOIN s USING (category_combined, week_end)
