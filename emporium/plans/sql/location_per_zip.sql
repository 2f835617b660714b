-- needs: zip_geolocation
SELECT geolocation_zip_code_prefix, b.s AS geolocation_state, b.lat AS geo_lat, b.lng AS geo_lng, b.city AS geo_city
FROM (
  SELECT geolocation_zip_code_prefix,
         min({'n': -n_points, 'sn': geolocation_state IS NULL, 's': geolocation_state,
              'lat': geo_lat, 'lng': geo_lng, 'city': geo_city}) AS b
  FROM zip_geolocation
  GROUP BY geolocation_zip_code_prefix
)
