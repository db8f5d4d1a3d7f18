-- Lines and revenue in three category and quantity bands.
SELECT count(*) AS lines, sum(ss_ext_sales_price) AS revenue FROM store_sales, item
WHERE ss_item_sk = i_item_sk AND ((i_category = 'Books' AND ss_quantity BETWEEN 1 AND 10)
  OR (i_category = 'Music' AND ss_quantity BETWEEN 11 AND 20) OR (i_category = 'Home' AND ss_quantity BETWEEN 21 AND 30))
