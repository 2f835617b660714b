SELECT customer_state, count(*) AS count
FROM customers
GROUP BY customer_state
ORDER BY count DESC, customer_state ASC NULLS LAST
LIMIT 5
