-- needs: clean_products
SELECT product_category_name_english, products,
       CAST(sign(w) * ((2 * abs(w) * 10 + products) // (2 * products)) / 10 AS DOUBLE) AS avg_weight_g,
       CAST(sign(v) * ((2 * abs(v) * 10 + products) // (2 * products)) / 10 AS DOUBLE) AS avg_volume_cm3,
       light, medium, heavy
FROM (
  SELECT product_category_name_english, count(*) AS products,
         sum(product_weight_g) AS w, sum(volume_cm3) AS v,
         count(*) FILTER (WHERE weight_tier = 'light') AS light,
         count(*) FILTER (WHERE weight_tier = 'medium') AS medium,
         count(*) FILTER (WHERE weight_tier = 'heavy') AS heavy
  FROM clean_products
  GROUP BY product_category_name_english
)
