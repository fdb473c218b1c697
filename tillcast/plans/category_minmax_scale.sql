-- category minmax scale
SELECT category_combined, date, payment_value, lo, hi, sales_scaled FROM scaled
