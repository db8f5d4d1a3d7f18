-- Word counts splitting lines on single spaces; lines of only spaces give none.
WITH pieces AS (SELECT string_split(text, chr(10)) AS l FROM documents),
lines AS (SELECT unnest(CASE WHEN l[-1] = '' THEN l[1:len(l) - 1] ELSE l END) AS line FROM pieces)
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word FROM lines
      WHERE NOT regexp_full_match(line, ' +')) t
GROUP BY word
