-- needs: clean_orders
SELECT anomaly, orders FROM (
  SELECT 'approved_before_purchase' AS anomaly, count(*) FILTER (WHERE order_approved_at < order_purchase_timestamp) AS orders, 1 AS k FROM (SELECT DISTINCT * FROM clean_orders)
  UNION ALL SELECT 'carrier_before_approval', count(*) FILTER (WHERE order_delivered_carrier_date < order_approved_at), 2 FROM (SELECT DISTINCT * FROM clean_orders)
  UNION ALL SELECT 'delivered_before_carrier', count(*) FILTER (WHERE order_delivered_customer_date < order_delivered_carrier_date), 3 FROM (SELECT DISTINCT * FROM clean_orders)
  UNION ALL SELECT 'delivered_before_purchase', count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp), 4 FROM (SELECT DISTINCT * FROM clean_orders)
  UNION ALL SELECT 'delivered_date_not_delivered', count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL AND order_status <> 'delivered'), 5 FROM (SELECT DISTINCT * FROM clean_orders)
  UNION ALL SELECT 'delivered_without_date', count(*) FILTER (WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL), 6 FROM (SELECT DISTINCT * FROM clean_orders)
)
