SELECT order_id, order_item_id, product_id, seller_id, price, freight_value,
       round(CAST(price AS DECIMAL(28,6)) + CAST(freight_value AS DECIMAL(28,6)), 2) AS item_total,
       PARSE_TIME(shipping_limit_date) AS shipping_limit_date
FROM (
  SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
         CASE WHEN NOT isnan(price) AND NOT isinf(price) AND price > 0 THEN price END AS price,
         CASE WHEN isnan(freight_value) OR isinf(freight_value) THEN NULL
              WHEN freight_value < 0 THEN 0.0 ELSE freight_value END AS freight_value
  FROM order_items
)
