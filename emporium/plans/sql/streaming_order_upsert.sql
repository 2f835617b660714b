-- needs: distinct_orders
SELECT * FROM distinct_orders
