-- Leading item id characters and a slice of the brand.
SELECT i_item_sk, substr(i_item_id, 1, 5) AS prefix, substr(i_brand, 3, 4) AS middle FROM item
