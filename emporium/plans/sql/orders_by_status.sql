-- needs: order_master_table
SELECT order_status, count(*) AS count
FROM order_master_table
GROUP BY order_status
ORDER BY count DESC, order_status ASC NULLS LAST
