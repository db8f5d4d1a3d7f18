-- Map chain, filter chain and mean over 0..n-1, n the store_sales row count.
WITH ids AS (SELECT range AS id FROM range((SELECT count(*) FROM store_sales)))
SELECT 'map_chain' AS variant, count(*) AS rows, CAST(sum(id + 4) AS DOUBLE) AS total FROM ids
UNION ALL
SELECT 'filter_chain', count(*), CAST(coalesce(sum(id), 0) AS DOUBLE) FROM ids
WHERE id % 100 <> 0 AND id % 101 <> 0 AND id % 102 <> 0 AND id % 103 <> 0
UNION ALL
SELECT 'average', count(*), avg(id) FROM ids
