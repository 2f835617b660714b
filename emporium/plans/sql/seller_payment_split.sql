-- needs: clean_items, clean_payments, order_payment_summary
SELECT order_id, seller_id, CAST(items_total AS DOUBLE) AS items_total,
       CASE WHEN seller_id IS NULL THEN total
            ELSE share + CASE WHEN row_number() OVER (PARTITION BY order_id ORDER BY lost DESC, seller_id)
                                   <= total - sum(share) OVER (PARTITION BY order_id) THEN 1 ELSE 0 END
       END / 100.0 AS amount
FROM (
  SELECT *, total * weight // weights AS share, total * weight % weights AS lost
  FROM (
    SELECT order_id, seller_id, items_total, CAST(round(total_paid * 100) AS HUGEINT) AS total,
           CAST(items_total * 100 AS HUGEINT) AS weight,
           CAST(sum(items_total) OVER (PARTITION BY order_id) * 100 AS HUGEINT) AS weights
    FROM order_payment_summary
    LEFT JOIN (
      SELECT order_id, seller_id, sum(item_total) AS items_total FROM clean_items
      WHERE seller_id IS NOT NULL GROUP BY order_id, seller_id HAVING sum(item_total) > 0
    ) USING (order_id)
    WHERE total_paid IS NOT NULL
  )
)
