-- Net paid rolled up over category and class, with grouping flags.
SELECT i_category, i_class, sum(ss_net_paid) AS net_paid, grouping(i_category) AS g_category, grouping(i_class) AS g_class
FROM store_sales JOIN item ON ss_item_sk = i_item_sk GROUP BY ROLLUP (i_category, i_class)
