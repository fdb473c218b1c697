-- sliding sequences
SELECT category_combined, date, x, y FROM samples
