-- translated products
SELECT pr.product_id, pr.product_category_name, tr.product_category_name_english, tr.category_combined
FROM products pr JOIN tr ON tr.product_category_name = pr.product_category_name
