-- Items matching prefix, suffix or infix patterns, excluding one brand suffix.
SELECT i_item_sk, i_color, i_brand FROM item WHERE (i_color LIKE 'p%' OR i_product_name LIKE '%ought' OR i_item_desc LIKE '%the%') AND NOT i_brand LIKE '%#1'
