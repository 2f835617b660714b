-- needs: distinct_orders, order_item_totals
SELECT o.*, c.customer_unique_id, t.order_total
FROM distinct_orders o
JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN order_item_totals t ON o.order_id = t.order_id
