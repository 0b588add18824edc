SELECT endpoint, regexp_replace(node.fullkey, '\[\d+\]', '[]', 'g') AS path,
       CASE WHEN node.type = 'VARCHAR' THEN 'string'
            WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(node.type) END AS json_type,
       count(*) AS occurrences, count(DISTINCT (response_id, item_index)) AS records
FROM {{response_elements}}, json_tree(element) AS node
GROUP BY 1, 2, 3
