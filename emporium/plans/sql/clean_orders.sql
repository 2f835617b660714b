SELECT order_id, customer_id, order_status,
       order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
       order_delivered_customer_date, order_estimated_delivery_date,
       CASE WHEN order_status = 'delivered'
            THEN CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                                CAST(order_delivered_customer_date AS DATE)) AS INTEGER) END AS delivery_days,
       coalesce(order_status = 'delivered'
                AND order_delivered_customer_date > order_estimated_delivery_date, false) AS is_late,
       CAST(year(order_purchase_timestamp) AS INTEGER) AS purchase_year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS purchase_month,
       CAST(dayofweek(order_purchase_timestamp) + 1 AS INTEGER) AS purchase_dow
FROM (
  SELECT order_id, customer_id, lower(trim(order_status, ' ')) AS order_status,
         PARSE_TIME(order_purchase_timestamp) AS order_purchase_timestamp,
         PARSE_TIME(order_approved_at) AS order_approved_at,
         PARSE_TIME(order_delivered_carrier_date) AS order_delivered_carrier_date,
         PARSE_TIME(order_delivered_customer_date) AS order_delivered_customer_date,
         PARSE_TIME(order_estimated_delivery_date) AS order_estimated_delivery_date
  FROM shop_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status IS NOT NULL
)
