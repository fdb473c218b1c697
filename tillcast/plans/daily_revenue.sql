-- daily revenue
WITH s AS (SELECT date, SUM(payment_value) AS v FROM order_facts GROUP BY date)
SELECT g.date, CAST(COALESCE(s.v, 0) AS DOUBLE) AS payment_value
FROM (SELECT CAST(unnest(generate_series(CAST(MIN(date) AS TIMESTAMP), CAST(MAX(date) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date FROM s) g
LEFT JOIN s USING (date)
