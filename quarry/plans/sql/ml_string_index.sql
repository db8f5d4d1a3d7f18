-- Item categories indexed by descending frequency, ties by name; NULL categories skipped.
WITH c AS (SELECT i_category, count(*) AS n FROM item WHERE i_category IS NOT NULL GROUP BY i_category),
r AS (SELECT i_category, CAST(row_number() OVER (ORDER BY n DESC, i_category) - 1 AS DOUBLE) AS category_index FROM c)
SELECT i_item_sk, item.i_category, category_index
FROM item JOIN r ON item.i_category = r.i_category
