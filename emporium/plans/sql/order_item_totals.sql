-- needs: clean_items
SELECT order_id,
       count(order_item_id) AS item_count,
       CAST(round(sum(CAST(price AS DECIMAL(28,6))), 2) AS DOUBLE) AS products_value,
       CAST(round(sum(CAST(freight_value AS DECIMAL(28,6))), 2) AS DOUBLE) AS freight_total,
       CAST(round(sum(item_total), 2) AS DOUBLE) AS order_total,
       coalesce(list_sort(list(DISTINCT product_id) FILTER (WHERE product_id IS NOT NULL)), []) AS product_ids,
       coalesce(list_sort(list(DISTINCT seller_id) FILTER (WHERE seller_id IS NOT NULL)), []) AS seller_ids
FROM clean_items
GROUP BY order_id
