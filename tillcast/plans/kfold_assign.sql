-- kfold assign
SELECT category_combined, date, CAST(ntile(3) OVER (PARTITION BY category_combined ORDER BY date) AS INTEGER) AS fold
FROM sample_split WHERE split = 'train'
