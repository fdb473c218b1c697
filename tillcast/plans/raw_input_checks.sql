-- raw input checks
SELECT 'purchases' AS table_name, 'duplicate_rows' AS rule,
       CAST((SELECT count(*) FROM purchases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)) AS BIGINT) AS n_rows
UNION ALL SELECT 'purchase_lines', 'duplicate_rows', (SELECT count(*) FROM purchase_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_lines))
UNION ALL SELECT 'purchase_payments', 'duplicate_rows', (SELECT count(*) FROM purchase_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_payments))
UNION ALL SELECT 'products', 'duplicate_rows', (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products))
UNION ALL SELECT 'category_names', 'duplicate_rows', (SELECT count(*) FROM category_names) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_names))
UNION ALL SELECT 'purchases', 'no_items', count(DISTINCT order_id) FROM purchases WHERE order_id NOT IN (SELECT order_id FROM purchase_lines WHERE order_id IS NOT NULL)
UNION ALL SELECT 'purchases', 'no_payment', count(DISTINCT order_id) FROM purchases WHERE order_id NOT IN (SELECT order_id FROM purchase_payments WHERE order_id IS NOT NULL)
UNION ALL SELECT 'purchase_lines', 'unknown_order', count(*) FROM purchase_lines WHERE order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL)
UNION ALL SELECT 'purchase_payments', 'unknown_order', count(*) FROM purchase_payments WHERE order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL)
UNION ALL SELECT 'purchase_payments', 'null_value', count(*) FROM purchase_payments WHERE payment_value IS NULL
UNION ALL SELECT 'products', 'null_category', count(*) FROM products WHERE product_category_name IS NULL
UNION ALL SELECT 'products', 'untranslated', count(*) FROM products WHERE product_category_name IS NOT NULL
  AND product_category_name NOT IN (SELECT product_category_name FROM category_names WHERE product_category_name IS NOT NULL)
UNION ALL SELECT 'category_names', 'null_english', count(*) FROM category_names WHERE product_category_name_english IS NULL
