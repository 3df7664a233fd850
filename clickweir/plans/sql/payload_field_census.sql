-- uses: payloads
SELECT field.key AS field_name,
       CASE field.type
           WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'text'
           WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'object' ELSE 'number'
       END AS value_kind,
       count(*) AS messages, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen,
       field.key IN ('user_id', 'product_id', 'action', 'event_timestamp') AS in_schema
FROM payloads, json_each(payload) AS field
GROUP BY ALL
