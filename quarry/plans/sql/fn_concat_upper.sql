-- Brand and color joined with and without NULL propagation; upper-cased category.
SELECT i_item_sk, i_brand || '/' || i_color AS joined, concat_ws('/', i_brand, i_color) AS joined_ws, upper(i_category) AS category FROM item
