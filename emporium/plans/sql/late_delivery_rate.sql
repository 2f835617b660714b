-- needs: order_master_table
SELECT late, total,
       CAST(CASE WHEN total > 0 THEN (2 * late * 1000 + total) // (2 * total) / 10 END AS DOUBLE) AS pct
FROM (SELECT count(*) FILTER (WHERE is_late) AS late, count(*) AS total FROM order_master_table)
