-- needs: order_master_table
SELECT DISTINCT order_id, order_total, total_paid,
       CAST(round(CAST(total_paid AS DECIMAL(28,6)) - CAST(order_total AS DECIMAL(28,6)), 2) AS DOUBLE) AS gap
FROM order_master_table
WHERE payment_match = false
