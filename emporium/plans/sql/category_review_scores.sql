-- needs: distinct_orders, latest_order_review, clean_products
SELECT product_category_name_english, orders,
       CAST((2 * s * 100 + orders) // (2 * orders) / 100 AS DOUBLE) AS avg_score,
       CAST((2 * neg * 1000 + orders) // (2 * orders) / 10 AS DOUBLE) AS negative_pct
FROM (
  SELECT oc.product_category_name_english, count(*) AS orders, sum(r.review_score) AS s,
         count(*) FILTER (WHERE r.review_score <= 2) AS neg
  FROM (
    SELECT DISTINCT i.order_id, p.product_category_name_english
    FROM order_items i LEFT JOIN clean_products p ON i.product_id = p.product_id
  ) oc
  JOIN (SELECT DISTINCT order_id FROM distinct_orders) o ON oc.order_id = o.order_id
  JOIN latest_order_review r ON oc.order_id = r.order_id
  WHERE r.review_score IS NOT NULL
  GROUP BY oc.product_category_name_english
)
