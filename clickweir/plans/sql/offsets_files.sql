SELECT split_part(file_path, '/', 2) AS checkpoint_name,
       try_cast(split_part(file_path, '/', 4) AS BIGINT) AS batch_id,
       regexp_replace(file_path, '/offsets/(\d+)$', '/commits/\1')
           IN (SELECT file_path FROM checkpoint_files) AS committed,
       string_split(file_text, chr(10)) AS lines,
       try_cast(try_cast(lines[2] AS JSON) ->> 'batchTimestampMs' AS BIGINT) AS time_ms,
       try_cast(try_cast(lines[2] AS JSON) ->> 'batchWatermarkMs' AS BIGINT) AS watermark_ms,
       try_cast(try_cast(lines[3] AS JSON) AS MAP(VARCHAR, MAP(INTEGER, BIGINT))) AS topics,
       len(lines) = 3 AND lines[1] = 'v1'
           AND time_ms IS NOT NULL AND watermark_ms IS NOT NULL AND topics IS NOT NULL AS readable
FROM checkpoint_files
WHERE regexp_full_match(file_path, 'checkpoints/[^/]+/offsets/(0|[1-9][0-9]{0,17})')
