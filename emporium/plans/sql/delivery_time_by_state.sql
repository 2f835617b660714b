-- needs: distinct_orders
SELECT customer_state, n AS delivered_orders,
       CAST(sign(d) * ((2 * abs(d) * 100 + n) // (2 * n)) / 100 AS DOUBLE) AS avg_delivery_days,
       CAST((2 * late * 1000 + n) // (2 * n) / 10 AS DOUBLE) AS late_pct
FROM (
  SELECT c.customer_state, count(*) AS n, sum(o.delivery_days) AS d, count(*) FILTER (WHERE o.is_late) AS late
  FROM distinct_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered' AND o.delivery_days IS NOT NULL
  GROUP BY c.customer_state
)
