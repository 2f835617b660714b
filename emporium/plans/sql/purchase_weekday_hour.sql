-- needs: distinct_orders
SELECT purchase_dow, CAST(hour(order_purchase_timestamp) AS INTEGER) AS purchase_hour, count(*) AS orders
FROM distinct_orders
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
