-- Ordered pairs of store_sales lines with equal item.
SELECT count(*) AS pairs FROM store_sales a JOIN store_sales b ON a.ss_item_sk = b.ss_item_sk
