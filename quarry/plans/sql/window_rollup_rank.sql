-- Net paid rolled up over category and class, ranked among siblings.
SELECT i_category, i_class, sum(ss_net_paid) AS paid, grouping(i_category) + grouping(i_class) AS level,
  rank() OVER (PARTITION BY grouping(i_category) + grouping(i_class), CASE WHEN grouping(i_class) = 0 THEN i_category END
               ORDER BY sum(ss_net_paid) DESC NULLS LAST) AS rank_within_parent
FROM store_sales JOIN item ON ss_item_sk = i_item_sk GROUP BY ROLLUP (i_category, i_class)
