-- needs: clean_payments
SELECT payment_installments, payments, orders, total_value,
       CAST((2 * card * 1000 + payments) // (2 * payments) / 10 AS DOUBLE) AS card_share_pct
FROM (
  SELECT payment_installments, count(*) AS payments, count(DISTINCT order_id) AS orders,
         CAST(coalesce(round(sum(CAST(payment_value AS DECIMAL(28,6))), 2), 0) AS DOUBLE) AS total_value,
         count(*) FILTER (WHERE payment_type = 'credit_card') AS card
  FROM clean_payments
  GROUP BY payment_installments
)
