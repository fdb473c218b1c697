-- sequence split
SELECT category_combined, date, sample_position, split FROM sample_split
