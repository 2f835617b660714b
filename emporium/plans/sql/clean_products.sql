SELECT p.product_id,
       coalesce(t.product_category_name_english, 'unknown') AS product_category_name_english,
       coalesce(p.product_weight_g, 0) AS product_weight_g,
       CAST(coalesce(p.product_length_cm, 0) AS BIGINT) * CAST(coalesce(p.product_height_cm, 0) AS BIGINT)
         * CAST(coalesce(p.product_width_cm, 0) AS BIGINT) AS volume_cm3,
       CASE WHEN coalesce(p.product_weight_g, 0) <= 500 THEN 'light'
            WHEN coalesce(p.product_weight_g, 0) <= 5000 THEN 'medium' ELSE 'heavy' END AS weight_tier,
       coalesce(p.product_photos_qty, 0) AS product_photos_qty
FROM products p
LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
