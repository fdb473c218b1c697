-- daily feature vectors
SELECT category_combined, date,
       CAST(row_number() OVER (PARTITION BY category_combined ORDER BY date) AS INTEGER) AS position, features
FROM scaled
