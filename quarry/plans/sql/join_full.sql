-- Per-store sales and returns counts, full outer joined.
SELECT coalesce(ss_store_sk, sr_store_sk) AS store_sk, sales, returns
FROM (SELECT ss_store_sk, count(*) AS sales FROM store_sales GROUP BY ss_store_sk) s
FULL OUTER JOIN (SELECT sr_store_sk, count(*) AS returns FROM store_returns GROUP BY sr_store_sk) r ON ss_store_sk = sr_store_sk
