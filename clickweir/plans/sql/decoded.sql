-- uses: payloads
SELECT *,
       make_timestamp(floor(epoch(event_timestamp) / 600)::BIGINT * 600000000) AS window_start,
       window_start + INTERVAL 10 MINUTES AS window_end
FROM (
    SELECT *,
           CASE WHEN json_type(payload, '$.user_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(payload ->> '$.user_id' AS INTEGER) END AS user_id,
           CASE WHEN json_type(payload, '$.product_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(payload ->> '$.product_id' AS INTEGER) END AS product_id,
           CASE WHEN json_type(payload, '$.quantity') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(payload ->> '$.quantity' AS INTEGER) END AS quantity,
           payload ->> '$.action' AS action,
           payload ->> '$.channel' AS channel,
           payload ->> '$.event_timestamp' AS event_time_text,
           regexp_extract(
               event_time_text,
               '^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|\+?(-?\d\d:\d\d))?$',
               ['clock', 'zone']) AS time_parts,
           try_cast(time_parts['clock'] AS TIMESTAMP)
               - coalesce(nullif(time_parts['zone'], '') || ':00', '0:00:00')::INTERVAL
               AS event_timestamp
    FROM payloads
)
