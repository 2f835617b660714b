-- needs: clean_items
SELECT seller_state, rank, seller_id, items, revenue FROM (
  SELECT s.seller_state, CAST(row_number() OVER (PARTITION BY s.seller_state ORDER BY t.revenue DESC, t.seller_id) AS INTEGER) AS rank,
         t.seller_id, t.items, t.revenue
  FROM (
    SELECT seller_id, count(*) AS items,
           CAST(coalesce(round(sum(CAST(price AS DECIMAL(28,6))), 2), 0) AS DOUBLE) AS revenue
    FROM clean_items WHERE seller_id IS NOT NULL
    GROUP BY seller_id
  ) t
  JOIN sellers s ON t.seller_id = s.seller_id
)
WHERE rank <= 3
