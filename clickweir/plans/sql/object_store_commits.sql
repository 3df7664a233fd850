-- uses: decoded
WITH moments AS (
    SELECT batch_no, 'committed' AS moment, batch_no AS last_seen FROM decoded
    UNION
    SELECT batch_no, 'interrupted', batch_no - 1 FROM decoded WHERE batch_no = 2
)
SELECT unnest(['table', 'archive']) AS sink, moments.batch_no, moment, count(*) AS row_count,
       count(DISTINCT user_id) AS user_count
FROM moments JOIN decoded ON decoded.batch_no <= last_seen
GROUP BY moments.batch_no, moment
