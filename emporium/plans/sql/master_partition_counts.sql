-- needs: clean_orders
SELECT purchase_year, purchase_month, count(*) AS rows
FROM clean_orders
GROUP BY purchase_year, purchase_month
