-- Distinct sale days per store numbered newest first.
SELECT *, dense_rank() OVER (PARTITION BY ss_store_sk ORDER BY ss_sold_date_sk DESC NULLS LAST) AS n FROM (SELECT DISTINCT ss_store_sk, ss_sold_date_sk FROM store_sales) d
