-- category first seen
SELECT * FROM first_seen
