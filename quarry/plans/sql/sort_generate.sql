-- Fixed-width sort records, one per store_sales row, seed 0.
SELECT range AS row_id,
       upper(substr(sha256('0:' || CAST(range AS VARCHAR)), 1, 20)) AS key,
       lpad(CAST(range AS VARCHAR), 32, '0') || repeat(chr(CAST(65 + range % 26 AS INTEGER)), 58) AS payload
FROM range((SELECT count(*) FROM store_sales))
