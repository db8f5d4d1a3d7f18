-- Item revenue as a percent of its class.
SELECT *, CAST(revenue * 100 AS DOUBLE) / NULLIF(CAST(sum(revenue) OVER (PARTITION BY i_class) AS DOUBLE), 0) AS share FROM (SELECT i_category, i_class, i_item_sk, sum(ss_ext_sales_price) AS revenue FROM store_sales JOIN item ON ss_item_sk = i_item_sk GROUP BY i_category, i_class, i_item_sk) r
