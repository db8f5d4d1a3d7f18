-- Directories, files and bytes under every directory, the directory itself included.
WITH e AS (SELECT DISTINCT path, kind, size_bytes FROM file_listing),
d AS (SELECT path FROM e WHERE kind = 'd')
SELECT d.path,
       count(*) FILTER (WHERE e.kind = 'd') AS dir_count,
       count(*) FILTER (WHERE e.kind = '-') AS file_count,
       CAST(coalesce(sum(e.size_bytes) FILTER (WHERE e.kind = '-'), 0) AS BIGINT) AS total_bytes
FROM d JOIN e ON e.path = d.path OR starts_with(e.path, d.path || '/')
GROUP BY d.path
