-- Each breakdown node's execution time minus that of its listed children.
WITH r AS (SELECT timestamp, iteration, unnest(results) AS r FROM run_records),
n AS (SELECT timestamp, iteration, r.name AS name, r.breakDown AS bd, unnest(r.breakDown) AS node FROM r)
SELECT timestamp, iteration, name, node.index AS node_index, node.nodeName AS node_name,
       node.executionTime AS execution_ms,
       node.executionTime - coalesce(list_sum(list_transform(
           list_filter(bd, lambda c: list_contains(node.children, c.index)),
           lambda c: coalesce(c.executionTime, 0.0))), 0.0) AS self_ms
FROM n
