-- compare transforms
SELECT 'raw' AS transform, avg((actual - raw) ^ 2) AS mse, avg(abs(actual - raw)) AS mae, sqrt(avg((actual - raw) ^ 2)) AS rmse
FROM weekly_test, weekly_means
UNION ALL
SELECT 'log', avg((actual - log) ^ 2), avg(abs(actual - log)), sqrt(avg((actual - log) ^ 2))
FROM weekly_test, weekly_means
