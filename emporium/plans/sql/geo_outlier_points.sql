SELECT geolocation_state, points, outside,
       CAST((2 * outside * 10000 + points) // (2 * points) / 100 AS DOUBLE) AS outside_pct
FROM (
  SELECT geolocation_state, count(*) AS points,
         count(*) FILTER (WHERE NOT coalesce(geolocation_lat BETWEEN -33.75 AND 5.27 AND geolocation_lng BETWEEN -73.99 AND -34.79
                                             AND NOT isnan(geolocation_lat) AND NOT isnan(geolocation_lng), false)) AS outside
  FROM geolocation
  GROUP BY geolocation_state
)
