-- Lines over all documents; a final newline does not start a line.
SELECT CAST(coalesce(sum(len(string_split(text, chr(10)))
                     - CASE WHEN text = '' OR suffix(text, chr(10)) THEN 1 ELSE 0 END), 0) AS BIGINT) AS lines
FROM documents
