-- weekly seasonal naive backtest: step h of the hold-out takes training position n_train + h - 12 * ceil(h / 12)
WITH s AS (SELECT *, CAST(count(*) FILTER (WHERE split = 'train') OVER () AS INTEGER) AS n_train FROM weekly_split),
a AS (SELECT t.payment_value AS actual, r.payment_value AS forecast
      FROM s t JOIN s r
        ON r.split = 'train'
       AND r.position = t.position - 12 * CAST(ceil((t.position - t.n_train) / 12.0) AS INTEGER)
      WHERE t.split = 'test' AND t.n_train >= 12)
SELECT CAST(count(*) AS INTEGER) AS n_test, avg((actual - forecast) ^ 2) AS mse, avg(abs(actual - forecast)) AS mae,
       sqrt(avg((actual - forecast) ^ 2)) AS rmse,
       100 * avg(abs(actual - forecast) / greatest(abs(actual), 2.220446049250313e-16)) AS mape
FROM a
