-- Items in three categories.
SELECT i_item_sk, i_category FROM item WHERE i_category IN ('Books', 'Home', 'Sports')
