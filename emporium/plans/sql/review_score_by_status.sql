-- needs: order_master_table
SELECT order_status,
       CAST(CASE WHEN count(review_score) > 0
                 THEN sign(sum(review_score)) * ((2 * abs(sum(review_score)) * 100 + count(review_score))
                                                // (2 * count(review_score))) / 100 END AS DOUBLE) AS avg_score,
       count(*) AS orders
FROM order_master_table
GROUP BY order_status
ORDER BY avg_score DESC NULLS LAST, order_status ASC NULLS LAST
