-- category mean forecast report
WITH m AS (SELECT category_combined, avg(y) AS pred FROM sample_split WHERE split = 'train' GROUP BY 1),
t AS (SELECT s.category_combined,
             CASE WHEN hi = lo THEN lo ELSE y * (hi - lo) + lo END AS actual,
             CASE WHEN hi = lo THEN lo ELSE m.pred * (hi - lo) + lo END AS forecast
      FROM sample_split s JOIN m USING (category_combined) WHERE split = 'test')
SELECT category_combined, CAST(count(*) AS INTEGER) AS n_test, CAST(NULL AS VARCHAR) AS best_params,
       sqrt(avg((actual - forecast) ^ 2)) AS rmse,
       100 * avg(abs(actual - forecast) / greatest(abs(actual), 2.220446049250313e-16)) AS mape
FROM t GROUP BY 1
