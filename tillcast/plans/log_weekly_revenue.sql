-- log weekly revenue
SELECT week_end, payment_value, ln(payment_value) AS log_payment_value
FROM weekly_revenue WHERE week_end >= DATE '2017-01-01' AND payment_value > 0
