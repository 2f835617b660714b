-- needs: sold
SELECT o.order_id, o.seller_id,
       count(p.order_id) AS past_orders,
       count(p.order_id) FILTER (WHERE p.arrived < o.bought) AS past_delivered,
       count(p.order_id) FILTER (WHERE p.arrived < o.bought AND p.is_late) AS past_late,
       CAST(coalesce(sum(len(list_filter(p.answers, lambda a: a.at < o.bought))), 0) AS BIGINT) AS past_reviews,
       sum(list_sum(list_transform(list_filter(p.answers, lambda a: a.at < o.bought), lambda a: a.score)))
         / sum(len(list_filter(p.answers, lambda a: a.at < o.bought))) AS past_avg_score
FROM sold o
LEFT JOIN sold p ON p.seller_id = o.seller_id AND p.bought < o.bought
GROUP BY o.order_id, o.seller_id
