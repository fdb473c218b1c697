-- forecast vs actual
SELECT week_end, split, CAST(NULL AS VARCHAR) AS model, payment_value AS actual, CAST(NULL AS DOUBLE) AS forecast,
       CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper
FROM weekly_split WHERE split = 'train'
UNION ALL SELECT week_end, 'test', 'raw', actual, raw, NULL, NULL FROM weekly_test, weekly_means
UNION ALL SELECT week_end, 'test', 'log', actual, log, NULL, NULL FROM weekly_test, weekly_means
