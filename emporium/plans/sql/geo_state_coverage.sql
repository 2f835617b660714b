SELECT geolocation_state, count(*) AS total
FROM geolocation
GROUP BY geolocation_state
ORDER BY total DESC, geolocation_state ASC NULLS LAST
LIMIT 10
