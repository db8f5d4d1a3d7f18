-- Pairs and value sum per item key of store_sales.
SELECT ss_item_sk AS key, count(*) AS pairs, sum(ss_net_paid) AS value_sum
FROM store_sales
GROUP BY ss_item_sk
