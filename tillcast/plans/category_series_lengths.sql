-- category series lengths
SELECT category_combined, n_days, n_samples, n_train, n_samples - n_train AS n_test,
       CASE WHEN n_train >= 3 AND n_samples - n_train >= 1 THEN 'ok' ELSE 'too_short' END AS status
FROM (SELECT category_combined, n_days, greatest(n_days - 30, 0) AS n_samples,
             CAST(floor(0.8 * greatest(n_days - 30, 0)) AS BIGINT) AS n_train
      FROM (SELECT category_combined, CAST(count(*) AS BIGINT) AS n_days FROM top_panel GROUP BY 1))
