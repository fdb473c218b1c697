-- monthly revenue
WITH s AS (SELECT last_day(date) AS month_end, SUM(payment_value) AS v FROM order_facts GROUP BY 1)
SELECT g.month_end, CAST(COALESCE(s.v, 0) AS DOUBLE) AS payment_value
FROM (SELECT last_day(CAST(unnest(generate_series(CAST(date_trunc('month', MIN(month_end)) AS TIMESTAMP),
                                                  CAST(date_trunc('month', MAX(month_end)) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE)) AS month_end FROM s) g
LEFT JOIN s USING (month_end)
