-- Top three items by revenue per category, ties kept.
SELECT * FROM (SELECT *, rank() OVER (PARTITION BY i_category ORDER BY revenue DESC NULLS LAST) AS rnk FROM (SELECT i_category, i_class, i_item_sk, sum(ss_ext_sales_price) AS revenue FROM store_sales JOIN item ON ss_item_sk = i_item_sk GROUP BY i_category, i_class, i_item_sk) r) x WHERE rnk <= 3
