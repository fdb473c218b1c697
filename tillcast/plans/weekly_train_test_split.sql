-- weekly train test split
SELECT * FROM weekly_split
