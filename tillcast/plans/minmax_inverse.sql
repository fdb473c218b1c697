-- minmax inverse
SELECT category_combined, date, CASE WHEN hi = lo THEN lo ELSE sales_scaled * (hi - lo) + lo END AS restored
FROM scaled
