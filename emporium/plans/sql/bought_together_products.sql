SELECT a.product_id,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(DISTINCT a.order_id) DESC, b.product_id) AS rank,
       b.product_id AS companion_id, count(DISTINCT a.order_id) AS orders
FROM order_items a
JOIN order_items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id
QUALIFY rank <= 5
