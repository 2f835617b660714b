-- needs: distinct_orders, location_per_zip
SELECT DISTINCT i.order_id, i.seller_id,
       round(2 * 6371.0 * asin(least(1.0, sqrt(
             pow(sin((radians(c.geo_lat) - radians(s.geo_lat)) / 2), 2)
           + cos(radians(s.geo_lat)) * cos(radians(c.geo_lat)) * pow(sin((radians(c.geo_lng) - radians(s.geo_lng)) / 2), 2)))), 1) AS distance_km,
       o.delivery_days
FROM order_items i
JOIN distinct_orders o ON i.order_id = o.order_id
JOIN sellers se ON i.seller_id = se.seller_id
JOIN location_per_zip s ON se.seller_zip_code_prefix = s.geolocation_zip_code_prefix
JOIN customers cu ON o.customer_id = cu.customer_id
JOIN location_per_zip c ON cu.customer_zip_code_prefix = c.geolocation_zip_code_prefix
WHERE i.seller_id IS NOT NULL
