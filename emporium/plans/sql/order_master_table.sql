-- needs: clean_orders, order_item_totals, order_payment_summary, latest_order_review, customer_geolocation
SELECT o.*,
       i.item_count, i.products_value, i.freight_total, i.order_total, i.product_ids, i.seller_ids,
       p.total_paid, p.payment_types, p.max_installments, p.payment_count, p.main_payment_type,
       r.review_score, r.has_comment, r.sentiment, r.review_creation_date,
       c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
       c.geo_lat, c.geo_lng, c.geo_city,
       CASE WHEN i.order_total >= 500 THEN 'high' WHEN i.order_total >= 100 THEN 'medium' ELSE 'low' END AS revenue_tier,
       abs(round(CAST(p.total_paid AS DECIMAL(28,6)) - CAST(i.order_total AS DECIMAL(28,6)), 2)) <= 1.00 AS payment_match
FROM clean_orders o
LEFT JOIN order_item_totals i ON o.order_id = i.order_id
LEFT JOIN order_payment_summary p ON o.order_id = p.order_id
LEFT JOIN latest_order_review r ON o.order_id = r.order_id
LEFT JOIN customer_geolocation c ON o.customer_id = c.customer_id
