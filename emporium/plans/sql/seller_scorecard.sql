-- needs: distinct_orders, latest_order_review, clean_items
SELECT a.seller_id, s.seller_state, a.orders, a.items, a.revenue, a.avg_review, a.late_orders
FROM (
  SELECT seller_id, count(*) AS orders, CAST(sum(items) AS BIGINT) AS items,
         CAST(coalesce(round(sum(sales), 2), 0) AS DOUBLE) AS revenue,
         CAST(CASE WHEN count(review_score) > 0
                   THEN (2 * sum(review_score) * 100 + count(review_score)) // (2 * count(review_score)) / 100 END AS DOUBLE) AS avg_review,
         count(*) FILTER (WHERE is_late) AS late_orders
  FROM (
    SELECT c.seller_id, c.order_id, count(*) AS items, sum(CAST(c.price AS DECIMAL(28,6))) AS sales,
           any_value(o.is_late) AS is_late, any_value(r.review_score) AS review_score
    FROM clean_items c
    JOIN distinct_orders o ON c.order_id = o.order_id
    LEFT JOIN latest_order_review r ON c.order_id = r.order_id
    WHERE c.seller_id IS NOT NULL
    GROUP BY c.seller_id, c.order_id
  )
  GROUP BY seller_id
) a
LEFT JOIN sellers s ON a.seller_id = s.seller_id
