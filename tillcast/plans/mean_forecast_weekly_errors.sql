-- mean forecast weekly errors
SELECT CAST(count(*) AS INTEGER) AS n_test, avg((actual - raw) ^ 2) AS mse, avg(abs(actual - raw)) AS mae,
       sqrt(avg((actual - raw) ^ 2)) AS rmse
FROM weekly_test, weekly_means
