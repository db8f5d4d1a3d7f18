-- Items sorted by category, price descending and key expression.
SELECT i_item_sk, i_category, i_current_price FROM item ORDER BY i_category NULLS FIRST, i_current_price DESC NULLS LAST, i_item_sk % 7, i_item_sk
