-- needs: distinct_master
SELECT purchase_year, purchase_month, orders, delivered, late,
       CAST(CASE WHEN delivered > 0 THEN (2 * late * 1000 + delivered) // (2 * delivered) / 10 END AS DOUBLE) AS late_pct,
       revenue, avg_review
FROM (
  SELECT purchase_year, purchase_month, count(*) AS orders,
         count(*) FILTER (WHERE order_status = 'delivered') AS delivered,
         count(*) FILTER (WHERE is_late) AS late,
         CAST(coalesce(round(sum(CAST(order_total AS DECIMAL(28,6))), 2), 0) AS DOUBLE) AS revenue,
         CAST(CASE WHEN count(review_score) > 0
                   THEN (2 * sum(review_score) * 100 + count(review_score)) // (2 * count(review_score)) / 100 END AS DOUBLE) AS avg_review
  FROM distinct_master
  GROUP BY purchase_year, purchase_month
)
