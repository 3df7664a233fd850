-- uses: archived_events
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding
    FROM (SELECT DISTINCT user_id, day, product_id FROM archived_events WHERE action = 'purchase')
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       a.holding AS baskets_a, b.holding AS baskets_b,
       count(*) * (SELECT count(DISTINCT (user_id, day)) FROM contents)
           / (a.holding * b.holding) AS lift
FROM contents a JOIN contents b USING (user_id, day)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding
