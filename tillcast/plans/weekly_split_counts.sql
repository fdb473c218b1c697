-- Weeks to train and to test on, empty splits included.
SELECT s.split, COUNT(w.week_end) AS n_weeks
FROM (VALUES ('train'), ('test')) s(split) LEFT JOIN weekly_split w ON w.split = s.split GROUP BY s.split
