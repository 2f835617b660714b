-- needs: clean_items, clean_products
SELECT CAST(row_number() OVER (ORDER BY t.revenue DESC, t.product_id) AS INTEGER) AS rank, t.product_id,
       p.product_category_name_english, t.items, t.revenue
FROM (
  SELECT product_id, count(*) AS items,
         CAST(coalesce(round(sum(CAST(price AS DECIMAL(28,6))), 2), 0) AS DOUBLE) AS revenue
  FROM clean_items WHERE product_id IS NOT NULL
  GROUP BY product_id
  ORDER BY revenue DESC, product_id
  LIMIT 10
) t
LEFT JOIN clean_products p ON t.product_id = p.product_id
ORDER BY rank
