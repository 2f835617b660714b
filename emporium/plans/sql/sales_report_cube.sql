-- needs: clean_items, clean_orders, clean_products, item_master_table
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'purchase_month' END,
                 CASE WHEN grouping(customer_state) = 0 THEN 'customer_state' END,
                 CASE WHEN grouping(seller_state) = 0 THEN 'seller_state' END,
                 CASE WHEN grouping(product_category_name_english) = 0 THEN 'product_category_name_english' END) AS split_by,
       month AS purchase_month, customer_state, seller_state, product_category_name_english,
       count(DISTINCT order_id) AS orders, count(DISTINCT order_id) FILTER (WHERE is_late) AS late_orders,
       count(DISTINCT customer_unique_id) AS buyers, count(*) AS items,
       coalesce(CAST(round(sum(CAST(item_total AS DECIMAL(28,6))), 2) AS DOUBLE), 0) AS revenue
FROM (SELECT *, strftime(order_purchase_timestamp, '%Y-%m') AS month FROM item_master_table)
GROUP BY CUBE (month, customer_state, seller_state, product_category_name_english)
