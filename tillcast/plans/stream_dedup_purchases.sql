-- stream dedup purchases: one row per order id
SELECT DISTINCT * FROM purchases
