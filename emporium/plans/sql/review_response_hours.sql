SELECT review_score, reviews, answered,
       CAST(CASE WHEN answered > 0 THEN sign(s) * ((2 * abs(s) * 10 + answered * 3600) // (2 * answered * 3600)) / 10 END AS DOUBLE) AS avg_answer_hours,
       CAST(CASE WHEN answered > 0 THEN (2 * day * 1000 + answered) // (2 * answered) / 10 END AS DOUBLE) AS answered_within_day_pct
FROM (
  SELECT review_score, count(*) AS reviews, count(gap) AS answered, sum(gap) AS s,
         count(*) FILTER (WHERE gap <= 86400) AS day
  FROM (
    SELECT CASE WHEN review_score BETWEEN 1 AND 5 THEN CAST(review_score AS INTEGER) END AS review_score,
           CAST(epoch(PARSE_TIME(review_answer_timestamp)) - epoch(PARSE_TIME(review_creation_date)) AS BIGINT) AS gap
    FROM order_reviews
  )
  GROUP BY review_score
)
