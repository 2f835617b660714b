-- needs: distinct_orders, clean_items
SELECT CAST(o.order_purchase_timestamp AS DATE) AS purchase_date, count(*) AS items,
       CAST(coalesce(round(sum(CAST(c.price AS DECIMAL(28,6))), 2), 0) AS DOUBLE) AS revenue
FROM clean_items c JOIN distinct_orders o ON c.order_id = o.order_id
WHERE o.order_purchase_timestamp IS NOT NULL
GROUP BY 1
