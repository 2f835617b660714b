-- needs: location_per_zip
SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
       l.geo_lat, l.geo_lng, l.geo_city
FROM customers c
LEFT JOIN location_per_zip l ON c.customer_zip_code_prefix = l.geolocation_zip_code_prefix
