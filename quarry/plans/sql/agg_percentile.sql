-- Exact median unit price per store.
SELECT ss_store_sk, quantile_cont(CAST(ss_sales_price AS DOUBLE), 0.5) AS median_price FROM store_sales GROUP BY ss_store_sk
