SELECT payment_type, count(*) AS count
FROM order_payments
GROUP BY payment_type
ORDER BY count DESC, payment_type ASC NULLS LAST
