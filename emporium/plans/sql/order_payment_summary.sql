-- needs: clean_payments
SELECT order_id,
       CAST(round(sum(paid), 2) AS DOUBLE) AS total_paid,
       coalesce(list_sort(list(payment_type) FILTER (WHERE payment_type IS NOT NULL)), []) AS payment_types,
       max(installments) AS max_installments,
       CAST(sum(n) AS BIGINT) AS payment_count,
       struct_extract(min({'r': -n, 'nl': payment_type IS NULL, 't': payment_type}), 't') AS main_payment_type
FROM (
  SELECT order_id, payment_type, count(*) AS n,
         sum(CAST(payment_value AS DECIMAL(28,6))) AS paid,
         max(payment_installments) AS installments
  FROM clean_payments
  GROUP BY order_id, payment_type
)
GROUP BY order_id
