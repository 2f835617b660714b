-- needs: distinct_orders
SELECT order_status, count(*) AS orders FROM distinct_orders GROUP BY order_status
