SELECT product_category_name, count(*) AS count
FROM products
GROUP BY product_category_name
ORDER BY count DESC, product_category_name ASC NULLS LAST
LIMIT 5
