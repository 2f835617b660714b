-- needs: validated_reviews
SELECT order_id, s.sc AS review_score, s.hc AS has_comment,
       CASE WHEN s.sc >= 4 THEN 'positive' WHEN s.sc = 3 THEN 'neutral'
            WHEN s.sc <= 2 THEN 'negative' ELSE 'unknown' END AS sentiment,
       s.d AS review_creation_date
FROM (
  SELECT order_id,
         max({'dn': review_creation_date IS NOT NULL, 'd': review_creation_date,
              'sn': review_score IS NOT NULL, 'sc': review_score, 'hc': has_comment}) AS s
  FROM validated_reviews
  GROUP BY order_id
)
