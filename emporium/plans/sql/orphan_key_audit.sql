SELECT 'order_items.order_id->shop_orders.order_id' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS orphans
FROM order_items WHERE order_id IS NOT NULL
UNION ALL
SELECT 'order_payments.order_id->shop_orders.order_id' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS orphans
FROM order_payments WHERE order_id IS NOT NULL
UNION ALL
SELECT 'order_reviews.order_id->shop_orders.order_id' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS orphans
FROM order_reviews WHERE order_id IS NOT NULL
UNION ALL
SELECT 'shop_orders.customer_id->customers.customer_id' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS orphans
FROM shop_orders WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'order_items.product_id->products.product_id' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS orphans
FROM order_items WHERE product_id IS NOT NULL
UNION ALL
SELECT 'order_items.seller_id->sellers.seller_id' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)) AS orphans
FROM order_items WHERE seller_id IS NOT NULL
UNION ALL
SELECT 'customers.customer_zip_code_prefix->geolocation.geolocation_zip_code_prefix' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)) AS orphans
FROM customers WHERE customer_zip_code_prefix IS NOT NULL
UNION ALL
SELECT 'sellers.seller_zip_code_prefix->geolocation.geolocation_zip_code_prefix' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)) AS orphans
FROM sellers WHERE seller_zip_code_prefix IS NOT NULL
UNION ALL
SELECT 'products.product_category_name->category_translation.product_category_name' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE product_category_name NOT IN (SELECT product_category_name FROM category_translation WHERE product_category_name IS NOT NULL)) AS orphans
FROM products WHERE product_category_name IS NOT NULL
