-- needs: distinct_orders, latest_order_review
SELECT is_late, orders, reviewed,
       CAST(CASE WHEN reviewed > 0 THEN (2 * s * 100 + reviewed) // (2 * reviewed) / 100 END AS DOUBLE) AS avg_score,
       CAST(CASE WHEN reviewed > 0 THEN (2 * neg * 1000 + reviewed) // (2 * reviewed) / 10 END AS DOUBLE) AS negative_pct
FROM (
  SELECT o.is_late, count(*) AS orders, count(r.review_score) AS reviewed, sum(r.review_score) AS s,
         count(*) FILTER (WHERE r.review_score <= 2) AS neg
  FROM distinct_orders o LEFT JOIN latest_order_review r ON o.order_id = r.order_id
  WHERE o.order_status = 'delivered'
  GROUP BY o.is_late
)
