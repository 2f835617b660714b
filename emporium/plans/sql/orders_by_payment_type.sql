-- needs: order_master_table
SELECT main_payment_type, count(*) AS count
FROM order_master_table
GROUP BY main_payment_type
ORDER BY count DESC, main_payment_type ASC NULLS LAST
