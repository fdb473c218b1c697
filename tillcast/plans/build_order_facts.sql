-- The order fact table.
SELECT * FROM order_facts
