-- Visitor address octets with their positions.
SELECT sourceIP, generate_subscripts(string_split(sourceIP, '.'), 1) - 1 AS pos, unnest(string_split(sourceIP, '.')) AS octet FROM uservisits
