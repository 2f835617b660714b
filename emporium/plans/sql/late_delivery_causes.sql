-- needs: clean_items, clean_orders
SELECT customer_state, count(*) AS late_orders,
       count(*) FILTER (WHERE order_delivered_carrier_date > deadline) AS seller_late,
       count(*) FILTER (WHERE order_delivered_carrier_date <= deadline) AS transit_late,
       count(*) FILTER (WHERE order_delivered_carrier_date IS NULL OR deadline IS NULL) AS unknown
FROM (SELECT DISTINCT * FROM clean_orders WHERE is_late)
LEFT JOIN (SELECT order_id, max(shipping_limit_date) AS deadline FROM clean_items GROUP BY order_id) USING (order_id)
LEFT JOIN (SELECT DISTINCT customer_id, customer_state FROM customers) USING (customer_id)
GROUP BY customer_state
