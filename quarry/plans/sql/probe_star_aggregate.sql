-- Four averages per item id over 2000 sales at TN stores, first 100 ids.
SELECT i_item_id, avg(ss_quantity) AS agg1, avg(ss_list_price) AS agg2, avg(ss_coupon_amt) AS agg3,
       avg(ss_sales_price) AS agg4
FROM store_sales, date_dim, item, store
WHERE ss_sold_date_sk = d_date_sk AND ss_item_sk = i_item_sk AND ss_store_sk = s_store_sk
  AND d_year = 2000 AND s_state = 'TN'
GROUP BY i_item_id
ORDER BY i_item_id
LIMIT 100
