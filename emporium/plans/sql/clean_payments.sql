SELECT order_id, lower(trim(payment_type, ' ')) AS payment_type, payment_installments,
       CASE WHEN isnan(payment_value) OR isinf(payment_value) THEN NULL
            WHEN payment_value < 0 THEN 0.0 ELSE payment_value END AS payment_value
FROM order_payments
