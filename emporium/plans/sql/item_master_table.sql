-- needs: clean_items, clean_orders, clean_products
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
       CAST(item_total AS DOUBLE) AS item_total,
       customer_id, order_status, order_purchase_timestamp, delivery_days, is_late, purchase_year, purchase_month,
       customer_unique_id, customer_state, product_category_name_english, volume_cm3, weight_tier, seller_city, seller_state
FROM clean_items
JOIN (SELECT DISTINCT * FROM clean_orders) USING (order_id)
LEFT JOIN (SELECT DISTINCT customer_id, customer_unique_id, customer_state FROM customers) USING (customer_id)
LEFT JOIN (SELECT DISTINCT * FROM clean_products) USING (product_id)
LEFT JOIN (SELECT DISTINCT seller_id, seller_city, seller_state FROM sellers) USING (seller_id)
