-- needs: distinct_orders
SELECT * FROM (
WITH counted AS (
  SELECT order_purchase_timestamp::DATE AS came,
         greatest(order_delivered_customer_date::DATE, order_purchase_timestamp::DATE) AS "left",
         order_delivered_customer_date IS NOT NULL AS done
  FROM distinct_orders
  WHERE order_purchase_timestamp IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
    AND (order_status <> 'delivered' OR order_delivered_customer_date IS NOT NULL)
),
days AS (
  SELECT unnest(generate_series(min(came), greatest(max(came), max("left") FILTER (done)), INTERVAL 1 DAY))::DATE AS date
  FROM counted
)
SELECT date,
       (SELECT count(*) FROM counted WHERE came = date) AS purchased,
       (SELECT count(*) FROM counted WHERE done AND "left" = date) AS delivered,
       (SELECT count(*) FROM counted WHERE came <= date AND (NOT done OR "left" > date)) AS open_orders
FROM days
)
