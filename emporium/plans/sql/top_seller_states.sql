SELECT seller_state, count(*) AS count
FROM sellers
GROUP BY seller_state
ORDER BY count DESC, seller_state ASC NULLS LAST
LIMIT 5
