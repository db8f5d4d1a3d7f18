-- Sample deviation over mean of quantity per item.
SELECT ss_item_sk, CASE WHEN avg(ss_quantity) = 0 THEN NULL ELSE stddev_samp(ss_quantity) / avg(ss_quantity) END AS variation
FROM store_sales GROUP BY ss_item_sk
