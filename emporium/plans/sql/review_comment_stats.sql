-- needs: validated_reviews
SELECT review_score, reviews, with_comment,
       CAST((2 * with_comment * 1000 + reviews) // (2 * reviews) / 10 AS DOUBLE) AS comment_pct,
       CAST(CASE WHEN with_comment > 0 THEN (2 * chars * 10 + with_comment) // (2 * with_comment) / 10 END AS DOUBLE) AS avg_comment_chars
FROM (
  SELECT review_score, count(*) AS reviews, count(*) FILTER (WHERE has_comment) AS with_comment,
         sum(CASE WHEN has_comment THEN length(trim(review_comment_message, ' ')) END) AS chars
  FROM validated_reviews
  GROUP BY review_score
)
