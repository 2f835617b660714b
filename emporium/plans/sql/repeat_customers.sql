-- needs: buyer_orders
SELECT customer_unique_id, count(*) AS orders, min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase,
       CAST(coalesce(round(sum(CAST(order_total AS DECIMAL(28,6))), 2), 0) AS DOUBLE) AS total_spent
FROM buyer_orders
GROUP BY customer_unique_id
HAVING count(*) >= 2
