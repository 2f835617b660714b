SELECT review_score, count(*) AS count
FROM order_reviews
GROUP BY review_score
ORDER BY count DESC, review_score ASC NULLS LAST
