-- Hot (>= 100), warm (>= 10) or cold per listed file by distinct allowed accesses.
WITH acc AS (
  SELECT path, count(*) AS n FROM (SELECT DISTINCT * FROM file_accesses WHERE allowed) a GROUP BY path
),
f AS (SELECT DISTINCT path FROM file_listing WHERE kind = '-')
SELECT f.path, coalesce(n, 0) AS accesses,
       CASE WHEN coalesce(n, 0) >= 100 THEN 'hot' WHEN coalesce(n, 0) >= 10 THEN 'warm' ELSE 'cold' END AS temperature
FROM f LEFT JOIN acc ON f.path = acc.path
