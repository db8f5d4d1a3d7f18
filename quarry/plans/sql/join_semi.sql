-- Items that were returned.
SELECT i_item_sk FROM item WHERE EXISTS (SELECT 1 FROM store_returns WHERE sr_item_sk = i_item_sk)
