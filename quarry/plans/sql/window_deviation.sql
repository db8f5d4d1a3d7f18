-- Item revenue minus its category mean.
SELECT *, revenue - avg(revenue) OVER (PARTITION BY i_category) AS deviation FROM (SELECT i_category, i_class, i_item_sk, sum(ss_ext_sales_price) AS revenue FROM store_sales JOIN item ON ss_item_sk = i_item_sk GROUP BY i_category, i_class, i_item_sk) r
