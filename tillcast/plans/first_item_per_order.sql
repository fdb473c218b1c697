-- first item per order
SELECT line.order_id, line.order_item_id, line.product_id, line.seller_id, line.price, line.freight_value,
       pr.product_category_name, tr.product_category_name_english, tr.category_combined
FROM line LEFT JOIN products pr ON pr.product_id = line.product_id
LEFT JOIN tr ON tr.product_category_name = pr.product_category_name
