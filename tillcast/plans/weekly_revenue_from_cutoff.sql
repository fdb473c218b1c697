-- weekly revenue from cutoff
SELECT week_end, payment_value FROM weekly_revenue WHERE week_end >= DATE '2017-01-01'
