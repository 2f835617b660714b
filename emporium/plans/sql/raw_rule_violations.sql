SELECT 'shop_orders' AS table_name, 'missing_required' AS rule,
       count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL OR order_status IS NULL) AS violations, count(*) AS rows
FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'unparsed_time',
       count(*) FILTER (WHERE (order_purchase_timestamp IS NOT NULL AND PARSE_TIME(order_purchase_timestamp) IS NULL)
                           OR (order_approved_at IS NOT NULL AND PARSE_TIME(order_approved_at) IS NULL)
                           OR (order_delivered_carrier_date IS NOT NULL AND PARSE_TIME(order_delivered_carrier_date) IS NULL)
                           OR (order_delivered_customer_date IS NOT NULL AND PARSE_TIME(order_delivered_customer_date) IS NULL)
                           OR (order_estimated_delivery_date IS NOT NULL AND PARSE_TIME(order_estimated_delivery_date) IS NULL)),
       count(*)
FROM shop_orders
UNION ALL
SELECT 'order_items', 'invalid_price',
       count(*) FILTER (WHERE price IS NULL OR isnan(price) OR isinf(price) OR price <= 0), count(*)
FROM order_items
UNION ALL
SELECT 'order_items', 'negative_freight', count(*) FILTER (WHERE freight_value < 0), count(*)
FROM order_items
UNION ALL
SELECT 'order_payments', 'negative_value', count(*) FILTER (WHERE payment_value < 0), count(*)
FROM order_payments
UNION ALL
SELECT 'order_reviews', 'invalid_score',
       count(*) FILTER (WHERE review_score IS NULL OR review_score < 1 OR review_score > 5), count(*)
FROM order_reviews
UNION ALL
SELECT 'products', 'missing_category', count(*) FILTER (WHERE product_category_name IS NULL), count(*)
FROM products
UNION ALL
SELECT 'geolocation', 'outside_box',
       count(*) FILTER (WHERE NOT coalesce(geolocation_lat BETWEEN -33.75 AND 5.27 AND geolocation_lng BETWEEN -73.99 AND -34.79
                                           AND NOT isnan(geolocation_lat) AND NOT isnan(geolocation_lng), false)),
       count(*)
FROM geolocation
