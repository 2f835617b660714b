-- needs: distinct_orders
SELECT date_trunc('hour', order_purchase_timestamp) AS window_start, count(*) AS orders
FROM distinct_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
