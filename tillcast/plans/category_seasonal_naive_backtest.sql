-- category seasonal naive backtest: the weekly split per category, then the same rule as the whole-shop one
WITH cs AS (SELECT category_combined, week_end, SUM(payment_value) AS v FROM weekly GROUP BY 1, 2),
g AS (SELECT category_combined, CAST(unnest(generate_series(CAST(MIN(week_end) AS TIMESTAMP), CAST(MAX(week_end) AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS week_end
      FROM cs GROUP BY category_combined),
rev AS (SELECT g.category_combined, g.week_end, CAST(COALESCE(cs.v, 0) AS DOUBLE) AS payment_value
        FROM g LEFT JOIN cs USING (category_combined, week_end)),
pos AS (SELECT *, CAST(row_number() OVER (PARTITION BY category_combined ORDER BY week_end) AS INTEGER) AS position,
               count(*) OVER (PARTITION BY category_combined) AS n
        FROM rev WHERE week_end >= DATE '2017-01-01' AND payment_value > 0),
s AS (SELECT *, CASE WHEN position <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split,
             CAST(floor(0.8 * n) AS INTEGER) AS n_train FROM pos),
a AS (SELECT t.category_combined, t.payment_value AS actual, r.payment_value AS forecast
      FROM s t JOIN s r
        ON r.category_combined = t.category_combined AND r.split = 'train'
       AND r.position = t.position - 12 * CAST(ceil((t.position - t.n_train) / 12.0) AS INTEGER)
      WHERE t.split = 'test' AND t.n_train >= 12)
SELECT k.category_combined, CAST(count(a.actual) AS INTEGER) AS n_test,
       avg((actual - forecast) ^ 2) AS mse, avg(abs(actual - forecast)) AS mae, sqrt(avg((actual - forecast) ^ 2)) AS rmse,
       100 * avg(abs(actual - forecast) / greatest(abs(actual), 2.220446049250313e-16)) AS mape
FROM (SELECT DISTINCT category_combined FROM s) k LEFT JOIN a USING (category_combined)
GROUP BY k.category_combined
