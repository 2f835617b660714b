-- needs: distinct_orders, order_item_totals
SELECT c.customer_state, count(*) AS orders,
       quantile_cont(t.order_total, 0.25) AS p25,
       quantile_cont(t.order_total, 0.5) AS p50,
       quantile_cont(t.order_total, 0.75) AS p75
FROM distinct_orders o
JOIN order_item_totals t ON o.order_id = t.order_id
LEFT JOIN customers c ON o.customer_id = c.customer_id
WHERE t.order_total IS NOT NULL
GROUP BY c.customer_state
