-- uses: offsets_files, planned_offsets
SELECT checkpoint_name, p.topic, p.partition_no, batch_id, next_offset AS resume_offset,
       count(msg_offset) AS pending_messages, min(broker_ts) AS oldest_pending
FROM planned_offsets p
JOIN (
    SELECT checkpoint_name, max(batch_id) AS batch_id
    FROM offsets_files
    WHERE committed AND readable
    GROUP BY checkpoint_name
) USING (checkpoint_name, batch_id)
LEFT JOIN topic_messages m
       ON m.topic = p.topic AND m.partition_no = p.partition_no AND msg_offset >= next_offset
GROUP BY ALL
