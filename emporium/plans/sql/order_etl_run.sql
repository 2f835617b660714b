-- needs: clean_orders, order_item_totals, order_payment_summary, latest_order_review, clean_products, zip_geolocation, order_master_table
SELECT 'orders_raw' AS stage, (SELECT count(*) FROM shop_orders) AS rows
UNION ALL SELECT 'orders_clean', (SELECT count(*) FROM clean_orders)
UNION ALL SELECT 'order_items_agg', (SELECT count(*) FROM order_item_totals)
UNION ALL SELECT 'payments_agg', (SELECT count(*) FROM order_payment_summary)
UNION ALL SELECT 'reviews_clean', (SELECT count(*) FROM latest_order_review)
UNION ALL SELECT 'products_clean', (SELECT count(*) FROM clean_products)
UNION ALL SELECT 'geolocation_clean', (SELECT count(*) FROM zip_geolocation)
UNION ALL SELECT 'master', (SELECT count(*) FROM order_master_table)
