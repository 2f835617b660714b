-- needs: order_master_table
SELECT customer_state,
       CAST(CASE WHEN nlat > 0 THEN sign(slat) * ((2 * abs(slat) * 10000 + nlat) // (2 * nlat)) / 10000 END AS DOUBLE) AS avg_lat,
       CAST(CASE WHEN nlng > 0 THEN sign(slng) * ((2 * abs(slng) * 10000 + nlng) // (2 * nlng)) / 10000 END AS DOUBLE) AS avg_lng,
       orders
FROM (
  SELECT customer_state,
         CAST(sum(CAST(geo_lat AS DECIMAL(28,6))) * 1000000 AS HUGEINT) AS slat,
         count(geo_lat) * 1000000 AS nlat,
         CAST(sum(CAST(geo_lng AS DECIMAL(28,6))) * 1000000 AS HUGEINT) AS slng,
         count(geo_lng) * 1000000 AS nlng,
         count(*) AS orders
  FROM order_master_table
  GROUP BY customer_state
)
ORDER BY orders DESC, customer_state ASC NULLS LAST
LIMIT 10
