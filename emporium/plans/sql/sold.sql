-- needs: clean_orders
SELECT order_id, seller_id, order_purchase_timestamp AS bought, is_late,
       CASE WHEN order_status = 'delivered' THEN order_delivered_customer_date END AS arrived, answers
FROM (SELECT DISTINCT * FROM clean_orders WHERE order_purchase_timestamp IS NOT NULL)
JOIN (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL) USING (order_id)
LEFT JOIN (
  SELECT order_id, list({'at': PARSE_TIME(review_answer_timestamp), 'score': review_score}) AS answers
  FROM order_reviews WHERE review_score BETWEEN 1 AND 5 GROUP BY order_id
) USING (order_id)
