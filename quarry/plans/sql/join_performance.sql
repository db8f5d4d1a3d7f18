-- Matched rows of range self-joins per key type, fanout and payload width.
WITH n AS (SELECT count(*) AS n FROM store_sales)
SELECT 'key_type' AS variant, unnest(['int', 'long', 'string', 'double']) AS setting, (SELECT n FROM n) AS matched_rows
UNION ALL
SELECT 'fanout', CAST(m AS VARCHAR), m * (SELECT n FROM n) FROM (SELECT unnest([1, 2, 4, 8, 16]) AS m) f
UNION ALL
SELECT 'payload', CAST(w AS VARCHAR), (SELECT n FROM n) FROM (SELECT unnest([1, 16, 128, 1024]) AS w) p
