-- Mean net paid.
SELECT avg(CAST(ss_net_paid AS DOUBLE)) AS mean FROM store_sales
