-- needs: order_master_table
SELECT revenue_tier, count(*) AS orders,
       CAST(coalesce(round(sum(CAST(order_total AS DECIMAL(28,6))), 2), 0) AS DOUBLE) AS revenue
FROM order_master_table
GROUP BY revenue_tier
