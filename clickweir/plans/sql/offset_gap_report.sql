SELECT topic, partition_no, msg_offset + 1 AS gap_start, lead(msg_offset) OVER log - 1 AS gap_end,
       gap_end - msg_offset AS missing, broker_ts AS before_ts, lead(broker_ts) OVER log AS after_ts
FROM topic_messages
WINDOW log AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
QUALIFY missing > 0
