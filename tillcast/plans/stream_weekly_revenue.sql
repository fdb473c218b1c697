-- stream weekly revenue: non-empty weeks of the fact table
SELECT week_end, CAST(SUM(payment_value) AS DOUBLE) AS payment_value, CAST(count(*) AS BIGINT) AS n_orders
FROM weekly GROUP BY week_end
