-- needs: order_master_table
SELECT customer_state, count(*) AS count
FROM order_master_table
GROUP BY customer_state
ORDER BY count DESC, customer_state ASC NULLS LAST
LIMIT 10
