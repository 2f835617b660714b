SELECT review_id, order_id,
       CASE WHEN review_score BETWEEN 1 AND 5 THEN CAST(review_score AS INTEGER) END AS review_score,
       coalesce(length(trim(review_comment_message, ' ')) > 0, false) AS has_comment,
       PARSE_TIME(review_creation_date) AS review_creation_date,
       review_comment_message
FROM order_reviews
