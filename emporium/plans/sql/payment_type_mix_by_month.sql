-- needs: distinct_orders, order_payment_summary
SELECT purchase_year, purchase_month, main_payment_type, orders,
       CAST((2 * orders * 1000 + month_orders) // (2 * month_orders) / 10 AS DOUBLE) AS pct
FROM (
  SELECT o.purchase_year, o.purchase_month, p.main_payment_type, count(*) AS orders,
         sum(count(*)) OVER (PARTITION BY o.purchase_year, o.purchase_month) AS month_orders
  FROM distinct_orders o LEFT JOIN order_payment_summary p ON o.order_id = p.order_id
  WHERE o.purchase_month IS NOT NULL
  GROUP BY 1, 2, 3
)
