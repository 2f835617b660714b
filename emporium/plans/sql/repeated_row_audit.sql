SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2)) AS repeated_keys
UNION ALL
SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT order_id FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2)) AS repeated_keys
UNION ALL
SELECT 'order_payments' AS table_name, (SELECT count(*) FROM order_payments) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT order_id FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2)) AS repeated_keys
UNION ALL
SELECT 'order_reviews' AS table_name, (SELECT count(*) FROM order_reviews) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT review_id FROM order_reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) >= 2)) AS repeated_keys
UNION ALL
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2)) AS repeated_keys
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2)) AS repeated_keys
UNION ALL
SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) >= 2)) AS repeated_keys
UNION ALL
SELECT 'geolocation' AS table_name, (SELECT count(*) FROM geolocation) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY geolocation_zip_code_prefix HAVING count(*) >= 2)) AS repeated_keys
UNION ALL
SELECT 'category_translation' AS table_name, (SELECT count(*) FROM category_translation) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT product_category_name FROM category_translation WHERE product_category_name IS NOT NULL GROUP BY product_category_name HAVING count(*) >= 2)) AS repeated_keys
