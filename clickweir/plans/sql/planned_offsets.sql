-- uses: offsets_files
SELECT checkpoint_name, batch_id, committed, topic.key AS topic,
       unnest(map_keys(topic.value)) AS partition_no, unnest(map_values(topic.value)) AS next_offset
FROM (SELECT *, unnest(map_entries(topics)) AS topic FROM offsets_files WHERE readable)
