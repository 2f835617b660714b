-- needs: order_master_table
SELECT * FROM order_master_table
