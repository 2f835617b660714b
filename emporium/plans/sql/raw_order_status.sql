SELECT order_status, count(*) AS count
FROM shop_orders
GROUP BY order_status
ORDER BY count DESC, order_status ASC NULLS LAST
