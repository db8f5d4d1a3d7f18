-- One row per listed path with its storage policy ('Replicated' when none).
SELECT DISTINCT path, kind, size_bytes, modified_at, coalesce(ec_policy, 'Replicated') AS storage_policy
FROM file_listing
