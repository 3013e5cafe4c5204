-- uses: bronze
SELECT feed, replace(regexp_replace(node.fullkey, '\[\d+\]', '[]', 'g'), '"', '') AS field_path,
       CASE node.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                      WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS value_count, count(DISTINCT doc_id) AS document_count,
       min(extracted_at) AS first_seen_at, max(extracted_at) AS last_seen_at
FROM bronze JOIN LATERAL json_tree(payload) node ON true
WHERE extracted_at IS NOT NULL AND node.type NOT IN ('OBJECT', 'ARRAY')
GROUP BY ALL
