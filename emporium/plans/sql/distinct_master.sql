-- needs: order_master_table
SELECT DISTINCT ON (order_id) * FROM order_master_table
