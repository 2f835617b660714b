SELECT geolocation_zip_code_prefix, list_sort(list(DISTINCT geolocation_state)) AS states, count(*) AS points
FROM geolocation
WHERE geolocation_lat BETWEEN -33.75 AND 5.27 AND geolocation_lng BETWEEN -73.99 AND -34.79
  AND NOT isnan(geolocation_lat) AND NOT isnan(geolocation_lng)
GROUP BY geolocation_zip_code_prefix
HAVING count(DISTINCT geolocation_state) >= 2
