-- The text of each message as strict JSON, or null if it is not one object.
SELECT * EXCLUDE (text),
       CASE WHEN json_type(text) = 'OBJECT' THEN text END AS payload
FROM (
    SELECT * REPLACE (
        CASE WHEN json_valid(text) THEN text
             WHEN json_valid(replace(text, chr(39), '"')) THEN replace(text, chr(39), '"')
        END AS text)
    FROM (
        SELECT partition_no, msg_offset, broker_ts, msg_value, try(decode(msg_value)) AS text,
               dense_rank() OVER (ORDER BY floor(epoch(broker_ts) / 900)) - 1 AS batch_no
        FROM topic_messages
        WHERE topic = 'clickstream'
    )
)
