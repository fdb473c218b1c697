-- recode categories
SELECT product_category_name, product_category_name_english, category_combined FROM tr
