-- Previous and next day's net paid per store.
SELECT ss_store_sk, ss_sold_date_sk, paid,
  lag(paid) OVER (PARTITION BY ss_store_sk ORDER BY ss_sold_date_sk) AS prev_paid,
  lead(paid) OVER (PARTITION BY ss_store_sk ORDER BY ss_sold_date_sk) AS next_paid
FROM (SELECT ss_store_sk, ss_sold_date_sk, sum(ss_net_paid) AS paid FROM store_sales WHERE ss_store_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL GROUP BY ss_store_sk, ss_sold_date_sk) d
