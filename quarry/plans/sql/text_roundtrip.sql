-- Every line of every document, as the multiset a line-file round trip returns.
WITH pieces AS (SELECT string_split(text, chr(10)) AS l FROM documents)
SELECT unnest(CASE WHEN l[-1] = '' THEN l[1:len(l) - 1] ELSE l END) AS value FROM pieces
