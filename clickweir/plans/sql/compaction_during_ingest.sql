-- uses: decoded
WITH batches AS (
    SELECT batch_no, count(*) FILTER (user_id <> 1) AS row_count,
           least(max(batch_no) OVER (), 5) AS compacted_after
    FROM decoded GROUP BY batch_no
),
versions AS (
    SELECT batch_no + (batch_no > compacted_after)::INT AS version, 'append' AS operation,
           batch_no AS last_batch
    FROM batches
    UNION
    SELECT compacted_after + 1, 'compact', compacted_after FROM batches
)
SELECT version, operation, batch_no, row_count
FROM versions JOIN batches ON batch_no <= last_batch
WHERE row_count > 0
