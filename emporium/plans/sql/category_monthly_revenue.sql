-- needs: distinct_orders, clean_items, clean_products
SELECT p.product_category_name_english, o.purchase_year, o.purchase_month, count(*) AS items,
       CAST(coalesce(round(sum(CAST(c.price AS DECIMAL(28,6))), 2), 0) AS DOUBLE) AS revenue
FROM clean_items c
JOIN distinct_orders o ON c.order_id = o.order_id
LEFT JOIN clean_products p ON c.product_id = p.product_id
GROUP BY 1, 2, 3
