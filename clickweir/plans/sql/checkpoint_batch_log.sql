-- uses: offsets_files, planned_offsets
SELECT f.checkpoint_name, f.batch_id, f.committed, f.readable,
       CASE WHEN f.readable THEN epoch_ms(nullif(f.time_ms, 0)) END AS batch_time,
       CASE WHEN f.readable THEN epoch_ms(nullif(f.watermark_ms, 0)) END AS watermark,
       CASE WHEN f.readable AND earlier.readable THEN (
           SELECT coalesce(sum(b.next_offset - a.next_offset), 0)::BIGINT
           FROM planned_offsets a
           JOIN planned_offsets b USING (checkpoint_name, topic, partition_no)
           WHERE a.checkpoint_name = f.checkpoint_name
             AND b.batch_id = f.batch_id AND a.batch_id = b.batch_id - 1)
       END AS input_offsets
FROM offsets_files f
LEFT JOIN offsets_files earlier
       ON earlier.checkpoint_name = f.checkpoint_name AND earlier.batch_id = f.batch_id - 1
