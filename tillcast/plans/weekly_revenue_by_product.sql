-- weekly revenue by product
WITH s AS (SELECT line.product_id, w.week_end, SUM(w.payment_value) AS v
           FROM weekly w JOIN line USING (order_id) GROUP BY 1, 2),
g AS (SELECT product_id, CAST(unnest(generate_series(CAST(MIN(week_end) AS TIMESTAMP), CAST(MAX(week_end) AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS week_end
      FROM s GROUP BY product_id)
SELECT g.product_id, g.week_end, CAST(COALESCE(s.v, 0) AS DOUBLE) AS payment_value
FROM g LEFT JOIN s USING (product_id, week_end)
