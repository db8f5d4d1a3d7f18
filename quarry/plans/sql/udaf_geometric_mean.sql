-- Geometric mean of unit sales price per store; 0 with a zero, NULL with no values.
SELECT ss_store_sk, count(ss_sales_price) AS n,
       CASE WHEN count(ss_sales_price) = 0 THEN NULL
            WHEN count(*) FILTER (WHERE ss_sales_price = 0) > 0 THEN 0.0
            ELSE exp(avg(ln(ss_sales_price))) END AS geo_mean
FROM store_sales
GROUP BY ss_store_sk
