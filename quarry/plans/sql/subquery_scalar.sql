-- Items priced above the mean price.
SELECT i_item_sk, i_current_price FROM item WHERE i_current_price > (SELECT avg(i_current_price) FROM item)
