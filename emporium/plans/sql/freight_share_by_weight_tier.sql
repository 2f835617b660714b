-- needs: clean_items, clean_products
SELECT weight_tier, items,
       CAST(CASE WHEN nf > 0 THEN sign(sf) * ((2 * abs(sf) * 100 + nf) // (2 * nf)) / 100 END AS DOUBLE) AS avg_freight,
       CAST(CASE WHEN pb IS NOT NULL THEN sign(fb) * ((2 * abs(fb) * 1000 + pb) // (2 * pb)) / 10 END AS DOUBLE) AS freight_pct
FROM (
  SELECT p.weight_tier, count(*) AS items,
         CAST(sum(CAST(c.freight_value AS DECIMAL(28,6))) * 1000000 AS HUGEINT) AS sf,
         count(c.freight_value) * 1000000 AS nf,
         CAST(sum(CASE WHEN c.price IS NOT NULL AND c.freight_value IS NOT NULL THEN CAST(c.freight_value AS DECIMAL(28,6)) END) * 1000000 AS HUGEINT) AS fb,
         CAST(sum(CASE WHEN c.price IS NOT NULL AND c.freight_value IS NOT NULL THEN CAST(c.price AS DECIMAL(28,6)) END) * 1000000 AS HUGEINT) AS pb
  FROM clean_items c LEFT JOIN clean_products p ON c.product_id = p.product_id
  GROUP BY p.weight_tier
)
