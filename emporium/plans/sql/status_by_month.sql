-- needs: distinct_orders
SELECT purchase_year, purchase_month, order_status, count(*) AS orders
FROM distinct_orders
GROUP BY 1, 2, 3
