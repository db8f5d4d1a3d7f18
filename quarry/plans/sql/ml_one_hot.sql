-- Indicator vectors of the category index with the last category dropped.
WITH c AS (SELECT i_category, count(*) AS n FROM item WHERE i_category IS NOT NULL GROUP BY i_category),
r AS (SELECT i_category, row_number() OVER (ORDER BY n DESC, i_category) - 1 AS idx, count(*) OVER () AS k FROM c)
SELECT i_item_sk, CAST(idx AS DOUBLE) AS category_index,
       list_transform(range(k - 1), lambda j: CASE WHEN j = idx THEN 1.0 ELSE 0.0 END) AS category_vec
FROM item JOIN r ON item.i_category = r.i_category
