WITH reviews AS (
  SELECT row_number() OVER () AS id, review_score <= 2 AS negative,
         list_distinct(list_transform(regexp_extract_all(review_comment_message, '\p{L}+'), lambda w: lower(w))) AS words
  FROM order_reviews
  WHERE review_score BETWEEN 1 AND 5 AND review_comment_message IS NOT NULL
)
SELECT word, count(*) AS reviews, count(*) FILTER (negative) AS negative_reviews,
       (negative_reviews / count(*)) / (SELECT nullif(count(*) FILTER (negative), 0) / count(*) FROM reviews) AS lift
FROM (SELECT unnest(words) AS word, negative FROM reviews)
GROUP BY word
