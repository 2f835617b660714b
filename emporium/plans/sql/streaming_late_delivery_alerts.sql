-- needs: distinct_orders
SELECT o.order_id, c.customer_state, o.order_delivered_customer_date AS delivered_at,
       CAST(date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS days_late
FROM distinct_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id
WHERE o.is_late
