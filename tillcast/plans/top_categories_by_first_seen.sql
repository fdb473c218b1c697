-- top categories by first seen
SELECT * FROM top_panel
