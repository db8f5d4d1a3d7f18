-- Lower-cased document text split on single ASCII white-space characters, trailing empties dropped.
SELECT doc_id,
       CASE WHEN text = '' THEN [''] WHEN body = '' THEN CAST([] AS VARCHAR[]) ELSE regexp_split_to_array(body, '[ \t\n\r\f\x0B]') END AS tokens
FROM (SELECT doc_id, text, regexp_replace(lower(text), '[ \t\n\r\f\x0B]+$', '') AS body FROM documents) d
