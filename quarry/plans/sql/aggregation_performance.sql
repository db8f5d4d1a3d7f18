-- avg(b) grouped by i mod g over 0..n-1, n the store_sales row count.
WITH ids AS (SELECT range AS i FROM range((SELECT count(*) FROM store_sales))),
g AS (SELECT unnest([2, 10, 100, 1000]) AS groups)
SELECT CAST(groups AS INTEGER) AS groups, i % groups AS a, avg(i) AS avg_b
FROM ids, g
GROUP BY groups, i % groups
