-- weekly revenue
SELECT week_end, payment_value FROM weekly_revenue
