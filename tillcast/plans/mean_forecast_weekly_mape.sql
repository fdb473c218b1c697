-- mean forecast weekly mape
SELECT 100 * avg(abs(actual - raw) / greatest(abs(actual), 2.220446049250313e-16)) AS mape
FROM weekly_test, weekly_means
