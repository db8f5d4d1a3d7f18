-- Sum, mean, count and sample deviation of net paid.
SELECT sum(ss_net_paid) AS total, avg(ss_net_paid) AS mean, count(ss_net_paid) AS n, stddev_samp(ss_net_paid) AS stddev FROM store_sales
