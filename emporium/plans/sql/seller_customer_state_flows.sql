-- needs: distinct_orders
SELECT seller_state, customer_state, count(*) AS orders,
       CAST(sign(sum(delivery_days)) * ((2 * abs(sum(delivery_days)) * 100 + count(*)) // (2 * count(*))) / 100 AS DOUBLE) AS avg_delivery_days
FROM (
  SELECT DISTINCT o.order_id, s.seller_state, c.customer_state, o.delivery_days
  FROM order_items i
  JOIN distinct_orders o ON i.order_id = o.order_id
  LEFT JOIN sellers s ON i.seller_id = s.seller_id
  LEFT JOIN customers c ON o.customer_id = c.customer_id
  WHERE i.seller_id IS NOT NULL AND o.order_status = 'delivered' AND o.delivery_days IS NOT NULL
)
GROUP BY seller_state, customer_state
