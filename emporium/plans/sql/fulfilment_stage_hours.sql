-- needs: distinct_orders
SELECT purchase_year, purchase_month, orders,
       CAST(CASE WHEN an > 0 THEN sign(a) * ((2 * abs(a) * 10 + an * 3600) // (2 * an * 3600)) / 10 END AS DOUBLE) AS approval_hours,
       CAST(CASE WHEN cn > 0 THEN sign(c) * ((2 * abs(c) * 10 + cn * 3600) // (2 * cn * 3600)) / 10 END AS DOUBLE) AS carrier_hours,
       CAST(CASE WHEN tn > 0 THEN sign(t) * ((2 * abs(t) * 10 + tn * 3600) // (2 * tn * 3600)) / 10 END AS DOUBLE) AS transit_hours
FROM (
  SELECT purchase_year, purchase_month, count(*) AS orders,
         sum(CAST(epoch(order_approved_at) - epoch(order_purchase_timestamp) AS BIGINT)) AS a,
         count(CAST(epoch(order_approved_at) - epoch(order_purchase_timestamp) AS BIGINT)) AS an,
         sum(CAST(epoch(order_delivered_carrier_date) - epoch(order_approved_at) AS BIGINT)) AS c,
         count(CAST(epoch(order_delivered_carrier_date) - epoch(order_approved_at) AS BIGINT)) AS cn,
         sum(CAST(epoch(order_delivered_customer_date) - epoch(order_delivered_carrier_date) AS BIGINT)) AS t,
         count(CAST(epoch(order_delivered_customer_date) - epoch(order_delivered_carrier_date) AS BIGINT)) AS tn
  FROM distinct_orders
  WHERE order_status = 'delivered' AND purchase_month IS NOT NULL
  GROUP BY 1, 2
)
