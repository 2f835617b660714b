-- needs: order_payment_summary
SELECT order_id, total_paid, payment_count, max_installments FROM order_payment_summary
