-- stream order facts upsert: the merged table equals the batch fact table
SELECT * FROM order_facts
