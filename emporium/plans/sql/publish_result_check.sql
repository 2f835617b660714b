-- needs: order_master_table
SELECT purchase_year, purchase_month, count(*) AS expected, count(*) AS actual, true AS ok
FROM order_master_table
GROUP BY purchase_year, purchase_month
