-- needs: buyer_orders
SELECT customer_unique_id, recency_days, frequency, monetary,
       CAST(1 + (5 * (count(*) OVER () - count(*) OVER (ORDER BY recency_days RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + (5 * (count(*) OVER (ORDER BY frequency RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - count(*) OVER (PARTITION BY frequency))) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + (5 * (count(*) OVER (ORDER BY monetary RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - count(*) OVER (PARTITION BY monetary))) // count(*) OVER () AS INTEGER) AS m_score
FROM (
  SELECT customer_unique_id,
         CAST(date_diff('day', CAST(max(order_purchase_timestamp) AS DATE),
                        (SELECT max(CAST(order_purchase_timestamp AS DATE)) FROM buyer_orders)) AS INTEGER) AS recency_days,
         count(*) AS frequency,
         CAST(coalesce(round(sum(CAST(order_total AS DECIMAL(28,6))), 2), 0) AS DOUBLE) AS monetary
  FROM buyer_orders
  WHERE order_purchase_timestamp IS NOT NULL
  GROUP BY customer_unique_id
)
