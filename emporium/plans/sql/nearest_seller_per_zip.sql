-- needs: location_per_zip
SELECT c.zip AS customer_zip_code_prefix, c.customers, n.best.zip AS seller_zip, round(n.best.km, 1) AS distance_km
FROM (SELECT customer_zip_code_prefix AS zip, count(*) AS customers FROM customers GROUP BY ALL) c
LEFT JOIN (
  SELECT p.geolocation_zip_code_prefix AS zip, min({
           'km': 2 * 6371.0 * asin(least(1.0, sqrt(
                 pow(sin((radians(s.geo_lat) - radians(p.geo_lat)) / 2), 2)
               + cos(radians(p.geo_lat)) * cos(radians(s.geo_lat)) * pow(sin((radians(s.geo_lng) - radians(p.geo_lng)) / 2), 2)))),
           'zip': s.geolocation_zip_code_prefix}) AS best
  FROM location_per_zip p
  CROSS JOIN (SELECT * FROM location_per_zip
              WHERE geolocation_zip_code_prefix IN (SELECT seller_zip_code_prefix FROM sellers)) s
  GROUP BY ALL
) n ON c.zip = n.zip
