SELECT geolocation_zip_code_prefix, geolocation_state,
       round(avg(geolocation_lat), 6) AS geo_lat,
       round(avg(geolocation_lng), 6) AS geo_lng,
       min(TITLE_CITY(geolocation_city)) AS geo_city,
       count(*) AS n_points
FROM geolocation
WHERE geolocation_lat BETWEEN -33.75 AND 5.27 AND geolocation_lng BETWEEN -73.99 AND -34.79
  AND NOT isnan(geolocation_lat) AND NOT isnan(geolocation_lng)
GROUP BY geolocation_zip_code_prefix, geolocation_state
