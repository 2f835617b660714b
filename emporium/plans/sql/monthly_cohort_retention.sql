-- needs: clean_orders
SELECT strftime(make_date(CAST(c // 12 AS INTEGER), CAST(c % 12 + 1 AS INTEGER), 1), '%Y-%m') AS cohort_month,
       CAST(m - c AS INTEGER) AS month_offset, count(*) AS persons
FROM (
  SELECT DISTINCT p.customer_unique_id, year(o.order_purchase_timestamp) * 12 + month(o.order_purchase_timestamp) - 1 AS m,
         min(year(o.order_purchase_timestamp) * 12 + month(o.order_purchase_timestamp) - 1) OVER (PARTITION BY p.customer_unique_id) AS c
  FROM clean_orders o JOIN customers p ON o.customer_id = p.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL
)
GROUP BY 1, 2
