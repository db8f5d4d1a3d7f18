-- Running sum and maximum of daily net paid per store.
SELECT ss_store_sk, ss_sold_date_sk, paid,
  sum(paid) OVER (PARTITION BY ss_store_sk ORDER BY ss_sold_date_sk ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_paid,
  max(paid) OVER (PARTITION BY ss_store_sk ORDER BY ss_sold_date_sk ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_max
FROM (SELECT ss_store_sk, ss_sold_date_sk, sum(ss_net_paid) AS paid FROM store_sales WHERE ss_store_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL GROUP BY ss_store_sk, ss_sold_date_sk) d
