-- Cheapest and dearest unit price per store.
SELECT ss_store_sk, min(ss_sales_price) AS min_price, max(ss_sales_price) AS max_price FROM store_sales GROUP BY ss_store_sk
