-- needs: distinct_orders
SELECT seller_id, n AS delivered_orders,
       CAST(sign(d) * ((2 * abs(d) * 100 + n) // (2 * n)) / 100 AS DOUBLE) AS avg_delivery_days,
       late AS late_orders,
       CAST((2 * late * 1000 + n) // (2 * n) / 10 AS DOUBLE) AS late_pct,
       CAST(CASE WHEN late > 0 THEN sign(ld) * ((2 * abs(ld) * 100 + late) // (2 * late)) / 100 END AS DOUBLE) AS avg_days_late
FROM (
  SELECT seller_id, count(*) AS n, sum(delivery_days) AS d, count(*) FILTER (WHERE is_late) AS late,
         sum(CASE WHEN is_late THEN date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) END) AS ld
  FROM (
    SELECT DISTINCT i.seller_id, o.order_id, o.delivery_days, o.is_late, o.order_estimated_delivery_date, o.order_delivered_customer_date
    FROM order_items i JOIN distinct_orders o ON i.order_id = o.order_id
    WHERE i.seller_id IS NOT NULL AND o.order_status = 'delivered' AND o.delivery_days IS NOT NULL
  )
  GROUP BY seller_id
)
