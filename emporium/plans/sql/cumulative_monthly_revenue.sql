-- needs: distinct_orders, order_item_totals
SELECT purchase_year, purchase_month,
       CAST(round(rev, 2) AS DOUBLE) AS revenue,
       CAST(round(sum(rev) OVER (ORDER BY purchase_year, purchase_month), 2) AS DOUBLE) AS cumulative_revenue
FROM (
  SELECT o.purchase_year, o.purchase_month, coalesce(sum(CAST(t.order_total AS DECIMAL(28,6))), 0) AS rev
  FROM distinct_orders o LEFT JOIN order_item_totals t ON o.order_id = t.order_id
  WHERE o.order_purchase_timestamp IS NOT NULL
  GROUP BY 1, 2
)
