-- needs: validated_reviews
SELECT CAST(review_creation_date AS DATE) AS review_date,
       CASE WHEN review_score >= 4 THEN 'positive' WHEN review_score = 3 THEN 'neutral'
            WHEN review_score <= 2 THEN 'negative' ELSE 'unknown' END AS sentiment,
       count(*) AS reviews
FROM validated_reviews WHERE review_creation_date IS NOT NULL
GROUP BY 1, 2
