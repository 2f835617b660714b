-- needs: clean_orders
SELECT table_name, row_key, reason, count(*) AS rows
FROM (
  SELECT 'shop_orders' AS table_name, order_id AS row_key, 'missing_required' AS reason
  FROM shop_orders
  WHERE order_id IS NULL OR customer_id IS NULL OR order_status IS NULL
  UNION ALL
  SELECT table_name, order_id,
         CASE WHEN order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
              THEN 'order_rejected' ELSE 'order_unknown' END
  FROM (
    SELECT 'order_items' AS table_name, order_id FROM order_items
    UNION ALL SELECT 'order_payments', order_id FROM order_payments
    UNION ALL SELECT 'order_reviews', order_id FROM order_reviews
  ) parts
  WHERE NOT EXISTS (SELECT 1 FROM clean_orders c WHERE c.order_id = parts.order_id)
  UNION ALL
  SELECT 'geolocation', geolocation_zip_code_prefix, 'outside_box'
  FROM geolocation
  WHERE NOT coalesce(geolocation_lat BETWEEN -33.75 AND 5.27 AND geolocation_lng BETWEEN -73.99 AND -34.79, false)
)
GROUP BY ALL
